-- uses: unseen, used
WITH contest AS (
    SELECT index_id, yr_qtr, file_name, file_date, true AS is_new FROM unseen WHERE file_date IS NOT NULL
    UNION ALL
    SELECT index_id, yr_qtr, file_name, file_date, false FROM used
)
SELECT index_id, yr_qtr,
       first(c.file_name ORDER BY c.file_date DESC, c.file_name DESC) AS file_name,
       max(c.file_date) AS file_date,
       first(c.file_name ORDER BY c.file_date DESC, c.file_name DESC) FILTER (NOT is_new) AS replaces,
       count(*) FILTER (is_new) AS candidates
FROM contest c
GROUP BY index_id, yr_qtr
HAVING first(is_new ORDER BY c.file_date DESC, c.file_name DESC)
