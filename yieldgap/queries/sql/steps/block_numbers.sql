-- uses: filled, block_cells
SELECT index_id, file_name, anchor, row_no, r.day, r.yr_qtr,
       map_from_entries(list((c.col_no, c.num_val))) AS col
FROM block_cells r
JOIN filled c USING (index_id, file_name, sheet, row_no)
GROUP BY ALL
