-- The first entry for each target quarter of each valid release.
-- uses: valid_forecasts
SELECT release_id, index_id, vintage,
       strftime(entry.target_date, '%Y-Q') || quarter(entry.target_date) AS yr_qtr, entry.*
FROM (SELECT *, unnest(forecasts) AS entry, generate_subscripts(forecasts, 1) AS place FROM valid_forecasts)
QUALIFY row_number() OVER (PARTITION BY release_id, yr_qtr ORDER BY place) = 1
