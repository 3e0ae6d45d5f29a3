-- Stored quarters in which forecasts were made.
-- uses: actuals_by_basis
SELECT * FROM actuals_by_basis a
WHERE EXISTS (SELECT 1 FROM estimates e WHERE e.index_id = a.index_id AND e.vintage = a.yr_qtr)
