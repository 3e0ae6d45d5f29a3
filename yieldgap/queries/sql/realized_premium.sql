-- uses: forecasts_by_basis, actuals_by_basis
WITH sums AS (
    SELECT index_id, vintage, basis, sum(f.eps) AS forward_eps, sum(a.eps) AS realized_eps
    FROM forecasts_by_basis f
    JOIN actuals_by_basis a USING (index_id, yr_qtr, basis)
    WHERE nth <= 4 AND a.eps IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT s.*,
       forward_eps * 100 / nullif(price, 0) - real_int_rate AS forward_premium,
       realized_eps * 100 / nullif(price, 0) - real_int_rate AS realized_premium
FROM sums s
JOIN actuals a ON a.index_id = s.index_id AND a.yr_qtr = s.vintage
