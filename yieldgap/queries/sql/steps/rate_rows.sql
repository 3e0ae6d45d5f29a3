WITH cells AS (
    SELECT DISTINCT * FROM sheet_cells
    WHERE file_name = 'real-rate.xlsx' AND row_no >= 12
      AND (text_val IS NOT NULL OR num_val IS NOT NULL OR date_val IS NOT NULL)
)
SELECT index_id, file_name, row_no, a.text_val, a.num_val, a.date_val AS rate_date, b.num_val AS real_int_rate,
       strftime(a.date_val, '%Y-Q') || quarter(a.date_val) AS yr_qtr
FROM (SELECT * FROM cells WHERE col_no = 1) a
FULL JOIN (SELECT * FROM cells WHERE col_no = 2) b USING (index_id, file_name, sheet, row_no)
