-- uses: parsed_manifests, seen, used, file_dates
SELECT index_id, file_name, d.file_date, d.yr_qtr, u.file_name IS NOT NULL AS used,
       coalesce(file_name = latest_used_file, false) AS is_latest
FROM seen
JOIN parsed_manifests USING (index_id)
JOIN file_dates d USING (file_name)
LEFT JOIN used u USING (index_id, file_name)
