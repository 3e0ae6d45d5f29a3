-- uses: parsed_manifests, seen, used, unseen
WITH holders AS (
    SELECT DISTINCT ON (index_id, yr_qtr) *
    FROM (SELECT * FROM used UNION ALL SELECT index_id, file_name, file_date, yr_qtr FROM unseen)
    WHERE file_date IS NOT NULL
    ORDER BY file_date DESC, file_name DESC
),
entries AS (
    SELECT index_id,
           list({yr_qtr: yr_qtr, file: file_name, date: file_date::VARCHAR} ORDER BY file_date DESC) AS files
    FROM holders GROUP BY index_id
),
names AS (
    SELECT index_id, list(file_name ORDER BY file_name DESC) AS files
    FROM (SELECT * FROM seen UNION SELECT index_id, file_name FROM unseen) GROUP BY index_id
)
SELECT index_id, coalesce(entries.files[1].file, '') AS latest_used_file,
       coalesce(entries.files, []) AS prev_used_files, coalesce(names.files, []) AS prev_files
FROM (SELECT index_id FROM parsed_manifests UNION SELECT index_id FROM unseen)
LEFT JOIN entries USING (index_id)
LEFT JOIN names USING (index_id)
