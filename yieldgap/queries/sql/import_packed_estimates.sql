-- uses: packed_entries
SELECT DISTINCT ON (index_id, vintage, yr_qtr) * EXCLUDE (slot_no)
FROM packed_entries
WHERE yr_qtr IS NOT NULL
ORDER BY slot_no
