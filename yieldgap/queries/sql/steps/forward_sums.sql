-- uses: forecasts_by_basis
SELECT index_id, vintage AS yr_qtr, basis, sum(eps) AS forward_eps
FROM forecasts_by_basis
WHERE nth <= 4
GROUP BY index_id, vintage, basis
HAVING count(*) = 4
