-- uses: earnings_files, label_rows, block_cells, annual_runs
WITH found AS (
    SELECT index_id, file_name, anchor, l.label_row, count(row_no)::INT AS length
    FROM label_rows l
    LEFT JOIN block_cells USING (index_id, file_name, anchor)
    GROUP BY ALL
)
SELECT index_id, file_name,
       max(label_row) FILTER (anchor = 'as_of') AS as_of_row,
       max(label_row) FILTER (anchor = 'estimates') AS estimates_row,
       max(label_row) FILTER (anchor = 'actuals') AS actuals_row,
       max(label_row) FILTER (anchor = 'margins') AS margins_row,
       max(label_row) FILTER (anchor = 'fundamentals') AS fundamentals_row,
       max(length) FILTER (anchor = 'estimates') AS forecast_rows,
       max(length) FILTER (anchor = 'actuals') AS history_rows,
       max(length) FILTER (anchor = 'fundamentals') AS fundamentals_rows,
       annual_first_col, annual_last_col
FROM earnings_files
LEFT JOIN found USING (index_id, file_name)
LEFT JOIN annual_runs USING (index_id, file_name)
GROUP BY ALL
