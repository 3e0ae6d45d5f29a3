-- uses: actuals_by_basis
SELECT index_id, basis, count(*) AS quarters,
       covar_pop(y, x) / var_pop(x) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN pow(corr(y, x), 2) END AS r_squared
FROM (SELECT index_id, basis, real_int_rate AS x, eps_12m * 100 / nullif(price, 0) AS y FROM actuals_by_basis)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY index_id, basis
HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
