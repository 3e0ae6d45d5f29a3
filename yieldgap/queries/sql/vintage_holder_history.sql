-- uses: valid_forecasts
SELECT index_id, vintage, (row_number() OVER by_arrival)::INT AS version_no, release_id, file_date,
       arrived_at AS valid_from, lead(arrived_at) OVER by_arrival AS valid_to
FROM valid_forecasts r
WHERE NOT EXISTS (
    SELECT 1 FROM valid_forecasts o
    WHERE o.index_id = r.index_id AND o.vintage = r.vintage
      AND (o.arrived_at, o.release_id) < (r.arrived_at, r.release_id)
      AND (o.file_date, o.release_id) > (r.file_date, r.release_id)
)
WINDOW by_arrival AS (PARTITION BY index_id, vintage ORDER BY arrived_at, release_id)
