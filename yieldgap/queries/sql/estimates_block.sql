-- uses: forecast_rows
SELECT * FROM forecast_rows
