-- uses: main_sheet, label_rows
WITH grid AS (
    SELECT c.*, row_no - label_row AS below
    FROM main_sheet c JOIN label_rows USING (index_id, file_name) WHERE anchor = 'margins'
),
years AS (
    SELECT index_id, file_name, col_no,
           coalesce(split_part(text_val, '*', 1),
                    CASE WHEN num_val = floor(num_val) THEN try_cast(num_val AS INT)::VARCHAR END) AS yr
    FROM grid
    WHERE below = 0
    QUALIFY col_no = row_number() OVER (PARTITION BY index_id, file_name ORDER BY col_no)
),
quarters AS (
    SELECT index_id, file_name, row_no, word AS name
    FROM grid WHERE col_no = 1 AND below BETWEEN 1 AND 4 AND word IN ('Q1', 'Q2', 'Q3', 'Q4')
)
SELECT index_id, file_name, yr || '-' || name AS yr_qtr, num_val AS op_margin
FROM years
JOIN quarters USING (index_id, file_name)
LEFT JOIN grid USING (index_id, file_name, row_no, col_no)
WHERE regexp_full_match(yr, '\d{4}')
QUALIFY row_number() OVER (PARTITION BY index_id, file_name, yr, name ORDER BY row_no, col_no) = 1
