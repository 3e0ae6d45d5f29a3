-- uses: earnings_files, label_rows, block_cells, annual_runs, spots
SELECT index_id, file_name,
       CASE WHEN file_date IS NULL THEN 'its name holds no date'
            WHEN labels IS NULL OR 'as_of' NOT IN labels THEN 'the label Date is missing'
            WHEN 'estimates' NOT IN labels THEN 'the label ESTIMATES is missing'
            WHEN 'actuals' NOT IN labels THEN 'the label ACTUALS is missing'
            WHEN 'margins' NOT IN labels THEN 'the label QTR is missing'
            WHEN 'fundamentals' NOT IN labels THEN 'the label END is missing'
            WHEN blocks IS NULL OR 'estimates' NOT IN blocks THEN 'the forecast block is empty'
            WHEN 'actuals' NOT IN blocks THEN 'the history block is empty'
            WHEN 'fundamentals' NOT IN blocks THEN 'the fundamentals block is empty'
            WHEN annual_first_col IS NULL THEN 'the sector sheet has no annual columns'
            WHEN first_undated = 1 THEN 'the as-of date is unreadable'
            WHEN first_undated = 2 THEN 'the date of the second price is unreadable'
            WHEN has_undated THEN 'a block has an unreadable date' END AS problem
FROM earnings_files
LEFT JOIN annual_runs USING (index_id, file_name)
LEFT JOIN (SELECT index_id, file_name, list(anchor) AS labels FROM label_rows GROUP BY ALL)
    USING (index_id, file_name)
LEFT JOIN (SELECT index_id, file_name, list(DISTINCT anchor) AS blocks, bool_or(day IS NULL) AS has_undated
           FROM block_cells GROUP BY ALL)
    USING (index_id, file_name)
LEFT JOIN (SELECT index_id, file_name, min(spot_no) AS first_undated FROM spots WHERE day IS NULL GROUP BY ALL)
    USING (index_id, file_name)
WHERE problem IS NOT NULL
