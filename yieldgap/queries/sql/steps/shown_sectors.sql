-- The sectors that the pages show, each beside its year's index row.
SELECT s.*, CASE WHEN s.op_eps < 0 THEN 0 ELSE s.op_eps END AS earnings, i.op_pe AS index_op_pe,
       s.yr::VARCHAR || CASE WHEN i.rep_eps IS NULL THEN 'E' ELSE '' END AS year_label
FROM sectors s
LEFT JOIN sectors i ON i.index_id = s.index_id AND i.yr = s.yr AND i.sector = 'Index'
WHERE s.sector <> 'Index' AND NOT contains(s.sector, 'Real_Estate')
