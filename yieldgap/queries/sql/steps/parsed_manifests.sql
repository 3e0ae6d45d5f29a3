SELECT index_id, unnest(from_json(CASE WHEN json_valid(body) THEN body END, '{
           "latest_used_file": "VARCHAR",
           "prev_used_files": [{"yr_qtr": "VARCHAR", "file": "VARCHAR", "date": "DATE"}],
           "prev_files": ["VARCHAR"]}'))
FROM manifests
WHERE json_valid(body)
