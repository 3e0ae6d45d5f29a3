-- uses: fundamentals_rows
SELECT * FROM fundamentals_rows
