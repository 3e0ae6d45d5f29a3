-- uses: arrived, seen
SELECT * FROM arrived
ANTI JOIN seen USING (index_id, file_name)
WHERE index_id NOT IN (SELECT index_id FROM manifests WHERE NOT json_valid(body))
