SELECT DISTINCT ON (release_id) *, strftime(as_of, '%Y-Q') || quarter(as_of) AS vintage
FROM forecast_releases
WHERE as_of IS NOT NULL AND len(forecasts) > 0 AND len([f FOR f IN forecasts IF f.target_date IS NULL]) = 0
