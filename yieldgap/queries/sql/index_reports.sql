-- uses: shown, current_targets, used
WITH covered AS (
    SELECT index_id, unnest([0, 1, 2, 3]) AS page_no, yr_qtr FROM shown
    UNION
    SELECT index_id, 1, yr_qtr FROM current_targets SEMI JOIN shown USING (index_id)
)
SELECT index_id, page_no, report_date,
       count(*) AS quarters, min(yr_qtr) AS first_quarter, max(yr_qtr) AS last_quarter
FROM covered
JOIN (SELECT index_id, max(file_date) AS report_date FROM used GROUP BY index_id) USING (index_id)
GROUP BY ALL
