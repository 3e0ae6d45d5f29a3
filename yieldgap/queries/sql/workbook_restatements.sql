-- uses: earnings_files, history_rows
WITH stated AS (
    SELECT index_id, yr_qtr, file_name, file_date, unnest(['op', 'rep']) AS basis, unnest([op_eps, rep_eps]) AS eps
    FROM (SELECT DISTINCT ON (index_id, file_name, yr_qtr) * FROM history_rows ORDER BY row_no)
    JOIN earnings_files USING (index_id, file_name)
    WHERE yr_qtr IS NOT NULL AND file_date IS NOT NULL
)
SELECT index_id, yr_qtr, basis, file_name,
       lag(file_name) OVER by_file AS prev_file, lag(eps) OVER by_file AS old_eps, eps AS new_eps
FROM stated
WHERE eps IS NOT NULL
WINDOW by_file AS (PARTITION BY index_id, yr_qtr, basis ORDER BY file_date, file_name)
QUALIFY old_eps <> new_eps
