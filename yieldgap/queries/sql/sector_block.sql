-- uses: filled, annual_runs, annual_headers, sector_names
WITH series AS (
    SELECT index_id, file_name, sector, min(row_no) - 8 AS sector_pos
    FROM (SELECT * FROM sector_names WHERE row_no BETWEEN 9 AND 19
          UNION ALL
          SELECT index_id, file_name, 8, 'Index' FROM annual_runs)
    GROUP BY ALL
),
numbers AS (
    SELECT index_id, file_name, row_no < 63 AS is_op, row_no - if(is_op, 8, 63) AS sector_pos, col_no, num_val
    FROM filled WHERE sheet = 'SECTOR EPS'
)
SELECT index_id, file_name, yr, sector, sector_pos, sector_pos = 0 AS is_index,
       max(num_val) FILTER (is_op AND col_no = eps_col) AS op_eps,
       max(num_val) FILTER (is_op AND col_no = pe_col) AS op_pe,
       max(num_val) FILTER (NOT is_op AND col_no = eps_col) AS rep_eps,
       max(num_val) FILTER (NOT is_op AND col_no = pe_col) AS rep_pe
FROM annual_headers
JOIN series USING (index_id, file_name)
LEFT JOIN numbers USING (index_id, file_name, sector_pos)
GROUP BY ALL
