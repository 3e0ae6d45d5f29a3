-- uses: earnings_files, label_rows, block_cells, annual_runs, spots
SELECT * FROM earnings_files
SEMI JOIN annual_runs USING (index_id, file_name)
SEMI JOIN (SELECT index_id, file_name FROM label_rows GROUP BY ALL HAVING count(*) = 5)
    USING (index_id, file_name)
SEMI JOIN (SELECT index_id, file_name FROM spots GROUP BY ALL HAVING count(day) = 2)
    USING (index_id, file_name)
SEMI JOIN (SELECT index_id, file_name FROM block_cells GROUP BY ALL
           HAVING count(DISTINCT anchor) = 3 AND count(day) = count(*))
    USING (index_id, file_name)
WHERE file_date IS NOT NULL
