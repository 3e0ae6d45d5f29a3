-- uses: file_dates
SELECT DISTINCT index_id, file_name, file_date, yr_qtr AS file_quarter
FROM sheet_cells
JOIN file_dates USING (file_name)
WHERE is_earnings
