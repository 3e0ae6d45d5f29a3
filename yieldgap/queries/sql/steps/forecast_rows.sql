-- uses: block_numbers, as_of_dates
SELECT index_id, file_name, row_no, vintage, day AS target_date, yr_qtr, col[3] AS op_eps, col[4] AS rep_eps,
       col[6] AS op_pe, col[7] AS rep_pe, col[9] AS op_eps_12m, col[10] AS rep_eps_12m
FROM block_numbers
LEFT JOIN as_of_dates USING (index_id, file_name)
WHERE anchor = 'estimates'
