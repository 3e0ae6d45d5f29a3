-- uses: rate_rows, workbook_rates
SELECT index_id, yr_qtr, real_int_rate
FROM workbook_rates
WHERE index_id NOT IN (SELECT index_id FROM rate_rows WHERE rate_date IS NULL)
