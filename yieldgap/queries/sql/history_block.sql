-- uses: history_rows
SELECT * FROM history_rows
