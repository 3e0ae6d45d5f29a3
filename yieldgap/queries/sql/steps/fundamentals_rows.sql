-- uses: block_numbers
SELECT index_id, file_name, row_no, day AS period_date, yr_qtr, col[4] AS div_ps, col[5] AS sales_ps,
       col[6] AS bk_val_ps, col[7] AS capex_ps, col[9] AS divisor
FROM block_numbers
WHERE anchor = 'fundamentals'
