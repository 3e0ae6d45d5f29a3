-- uses: parsed_manifests
SELECT DISTINCT index_id, unnest(prev_files) AS file_name FROM parsed_manifests
