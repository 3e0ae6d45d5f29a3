-- The columns between the first two blanks in row 8 of the sector sheet, from column C on.
-- uses: filled
SELECT index_id, file_name, blanks[1]::INT + 1 AS annual_first_col, blanks[2]::INT - 1 AS annual_last_col
FROM (
    SELECT *, [c FOR c IN range(3, list_max(cols) + 3) IF NOT list_contains(cols, c)] AS blanks
    FROM (SELECT index_id, file_name, list(col_no) AS cols
          FROM filled WHERE sheet = 'SECTOR EPS' AND row_no = 8 GROUP BY ALL)
)
WHERE annual_first_col <= annual_last_col
