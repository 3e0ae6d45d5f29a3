-- Column A of the rows below each label, down to the first row that has no successor in the block.
-- uses: filled, label_rows
WITH below AS (
    SELECT c.*, anchor, label_row
    FROM filled c
    JOIN label_rows USING (index_id, file_name, sheet)
    WHERE col_no = 1 AND row_no >= label_row AND anchor IN ('estimates', 'actuals', 'fundamentals')
      AND (anchor <> 'estimates' OR coalesce(text_val, '') NOT IN ('ACTUALS', 'Actuals'))
),
ends AS (
    SELECT index_id, file_name, anchor, min(row_no) AS last_row
    FROM below
    ANTI JOIN (SELECT * REPLACE (row_no - 1 AS row_no) FROM below) USING (index_id, file_name, anchor, row_no)
    GROUP BY ALL
)
SELECT below.* FROM below JOIN ends USING (index_id, file_name, anchor)
WHERE row_no > label_row AND row_no <= last_row
