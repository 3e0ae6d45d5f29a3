-- uses: block_numbers
SELECT index_id, file_name, row_no, day AS price_date, yr_qtr, col[2] AS price, col[3] AS op_eps,
       col[4] AS rep_eps, col[6] AS op_pe, col[7] AS rep_pe, col[9] AS op_eps_12m, col[10] AS rep_eps_12m
FROM block_numbers
WHERE anchor = 'actuals'
