-- Each shown quarter with the forecasts of whole years that were made in it.
-- uses: shown, forecasts_by_basis
SELECT s.index_id, s.yr_qtr, s.basis, left(f.yr_qtr, 4)::INT AS target_year, f.eps_12m AS forecast,
       CASE WHEN s.yr_qtr LIKE '%Q4' THEN s.eps_12m END AS actual
FROM shown s
LEFT JOIN forecasts_by_basis f
  ON f.index_id = s.index_id AND f.vintage = s.yr_qtr AND f.basis = s.basis AND f.yr_qtr LIKE '%Q4'
