-- uses: filled, annual_runs
SELECT index_id, file_name, try_cast(left(text_val, 4) AS INT) AS yr,
       min(col_no) FILTER (text_val LIKE '%EPS') AS eps_col, min(col_no) FILTER (text_val LIKE '%P/E') AS pe_col
FROM filled
JOIN annual_runs USING (index_id, file_name)
WHERE sheet = 'SECTOR EPS' AND row_no = 6 AND col_no BETWEEN annual_first_col AND annual_last_col
  AND regexp_matches(text_val, '^\d{4}') AND right(text_val, 3) IN ('EPS', 'P/E')
GROUP BY ALL
