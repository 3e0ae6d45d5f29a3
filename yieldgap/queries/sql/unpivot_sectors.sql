-- uses: panel_values
SELECT index_id, yr || if(index_rep_eps IS NULL, 'E', '') AS year_label,
       replace(series, '_', ' ') AS sector_label, value AS op_pe
FROM panel_values
JOIN sector_panels USING (index_id, yr)
WHERE measure = 'op_pe' AND series <> 'index' AND NOT contains(series, 'real_estate')
