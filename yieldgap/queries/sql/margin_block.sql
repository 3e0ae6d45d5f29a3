-- uses: margin_quarters
SELECT * FROM margin_quarters
