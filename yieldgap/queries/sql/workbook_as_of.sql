-- uses: earnings_files, as_of_dates
SELECT index_id, file_name, file_date, file_quarter, as_of, vintage, file_quarter = vintage AS same_quarter
FROM earnings_files
LEFT JOIN as_of_dates USING (index_id, file_name)
