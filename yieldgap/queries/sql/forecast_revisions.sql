-- uses: forecasts_by_basis
WITH years AS (SELECT * FROM forecasts_by_basis WHERE yr_qtr LIKE '%Q4'),
firsts AS (SELECT index_id, yr_qtr, basis, arg_min(eps_12m, vintage) AS earliest FROM years GROUP BY ALL)
SELECT y.index_id, left(y.yr_qtr, 4)::INT AS target_year, y.basis, y.vintage, y.eps_12m AS forecast,
       p.vintage AS prev_vintage,
       y.eps_12m - p.eps_12m AS revision,
       (y.eps_12m - earliest) / nullif(abs(earliest), 0) * 100 AS drift_pct
FROM years y
JOIN firsts USING (index_id, yr_qtr, basis)
ASOF LEFT JOIN years p
  ON p.index_id = y.index_id AND p.yr_qtr = y.yr_qtr AND p.basis = y.basis AND y.vintage > p.vintage
