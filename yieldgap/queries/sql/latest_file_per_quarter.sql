-- uses: arrived
SELECT DISTINCT ON (index_id, yr_qtr) index_id, yr_qtr, file_name, file_date
FROM arrived
WHERE file_date IS NOT NULL
ORDER BY file_date DESC, file_name DESC
