-- uses: filled
SELECT index_id, file_name, sheet, anchor, min(row_no) AS label_row
FROM filled
JOIN (VALUES ('as_of', 'ESTIMATES&PEs', 'Date'), ('as_of', 'ESTIMATES&PEs', 'Data as of the close of:'),
             ('estimates', 'ESTIMATES&PEs', 'ESTIMATES'),
             ('actuals', 'ESTIMATES&PEs', 'ACTUALS'), ('actuals', 'ESTIMATES&PEs', 'Actuals'),
             ('margins', 'ESTIMATES&PEs', 'QTR'),
             ('fundamentals', 'QUARTERLY DATA', 'END')) AS known (anchor, sheet, text_val)
    USING (sheet, text_val)
WHERE col_no = 1
GROUP BY ALL
