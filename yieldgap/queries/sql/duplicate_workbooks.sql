-- uses: filled
WITH contents AS (
    SELECT index_id, file_name,
           list((sheet, row_no, col_no, text_val, num_val, date_val) ORDER BY sheet, row_no, col_no) AS cells
    FROM filled GROUP BY ALL
)
SELECT index_id, unnest(names) AS file_name, list_min(names) AS original, len(names) AS group_size
FROM (SELECT index_id, list(file_name) AS names FROM contents GROUP BY index_id, cells HAVING count(*) > 1)
