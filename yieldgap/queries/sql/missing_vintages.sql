-- uses: used
SELECT index_id, yr_qtr, first(u.file_name ORDER BY file_date DESC, u.file_name DESC) AS file_name,
       yr_qtr = (SELECT max(o.yr_qtr) FROM used o WHERE o.index_id = u.index_id) AS is_current
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM estimates e WHERE e.index_id = u.index_id AND e.vintage = u.yr_qtr)
GROUP BY index_id, yr_qtr
