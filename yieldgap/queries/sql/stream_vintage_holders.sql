-- uses: valid_forecasts
SELECT DISTINCT ON (index_id, vintage) index_id, vintage, file_date, release_id
FROM valid_forecasts
ORDER BY file_date DESC, release_id DESC
