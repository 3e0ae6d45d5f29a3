-- uses: actuals_by_basis
SELECT a.index_id, a.yr_qtr, a.basis, a.eps_12m AS stated_12m, sum(b.eps) AS summed_12m,
       a.eps_12m - sum(b.eps) AS difference
FROM actuals_by_basis a
JOIN actuals_by_basis b ON b.index_id = a.index_id AND b.basis = a.basis AND b.q BETWEEN a.q - 3 AND a.q
GROUP BY a.index_id, a.yr_qtr, a.basis, a.eps_12m
HAVING count(b.eps) = 4 AND round(abs(difference), 6) > 0.025
