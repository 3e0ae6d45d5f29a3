-- uses: parsed_manifests
SELECT DISTINCT index_id, entry.file AS file_name, entry.date AS file_date, entry.yr_qtr
FROM (SELECT index_id, unnest(prev_used_files) AS entry FROM parsed_manifests)
