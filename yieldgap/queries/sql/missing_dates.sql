-- uses: spots, block_cells, rate_rows
SELECT index_id, file_name, if(spot_no = 1, 'as_of', 'second_price') AS place, row_no,
       text_val AS found_text, num_val AS found_number
FROM spots WHERE day IS NULL
UNION ALL
SELECT index_id, file_name,
       CASE anchor WHEN 'estimates' THEN 'forecast' WHEN 'actuals' THEN 'history' ELSE anchor END,
       row_no, text_val, num_val
FROM block_cells WHERE day IS NULL
UNION ALL
SELECT index_id, file_name, 'rate', row_no, text_val, num_val FROM rate_rows WHERE rate_date IS NULL
