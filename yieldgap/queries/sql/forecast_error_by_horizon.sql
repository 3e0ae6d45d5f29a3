-- uses: forecasts_by_basis, actuals_by_basis
SELECT index_id, basis, a.q - (left(vintage, 4)::INT * 4 + right(vintage, 1)::INT - 1) AS horizon,
       count(*) AS forecasts,
       count(*) FILTER (f.eps > a.eps) AS too_high,
       avg(f.eps - a.eps) AS mean_error,
       avg(abs(f.eps - a.eps)) AS mean_abs_error,
       sqrt(avg(pow(f.eps - a.eps, 2))) AS rmse
FROM forecasts_by_basis f
JOIN actuals_by_basis a USING (index_id, yr_qtr, basis)
WHERE a.eps IS NOT NULL
GROUP BY ALL
