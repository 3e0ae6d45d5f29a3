-- uses: workbook_rates
SELECT * FROM workbook_rates
