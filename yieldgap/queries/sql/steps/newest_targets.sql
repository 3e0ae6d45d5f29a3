-- The targets of the newest valid release of each vintage.
-- uses: valid_forecasts, released_targets
SELECT * EXCLUDE (release_id), release_id
FROM released_targets
WHERE release_id IN (
    SELECT first(release_id ORDER BY file_date DESC, release_id DESC)
    FROM valid_forecasts
    GROUP BY index_id, vintage
)
