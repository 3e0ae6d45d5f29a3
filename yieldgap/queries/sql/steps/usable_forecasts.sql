-- Forecasts that are complete and do not look back.
SELECT *, row_number() OVER (PARTITION BY index_id, vintage ORDER BY yr_qtr) AS nth
FROM estimates
WHERE COLUMNS(*) IS NOT NULL AND yr_qtr >= vintage
