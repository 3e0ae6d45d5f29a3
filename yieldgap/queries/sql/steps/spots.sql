-- Where the two spot prices are due, and what stands there.
-- uses: main_sheet, label_rows
WITH due AS (
    SELECT index_id, file_name, 1 AS spot_no, label_row AS row_no, 4 AS col_no,
           label_row + 1 AS price_row, 4 AS price_col
    FROM label_rows WHERE anchor = 'as_of'
    UNION ALL
    SELECT index_id, file_name, 2, label_row - 2, 1, label_row - 2, 2 FROM label_rows WHERE anchor = 'actuals'
)
SELECT index_id, file_name, spot_no, row_no, day, yr_qtr, text_val, num_val, price
FROM due
LEFT JOIN main_sheet USING (index_id, file_name, row_no, col_no)
LEFT JOIN (SELECT index_id, file_name, row_no AS price_row, col_no AS price_col, num_val AS price FROM main_sheet)
    USING (index_id, file_name, price_row, price_col)
