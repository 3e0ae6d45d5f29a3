-- uses: merged_quarters, quarter_quotes
SELECT m.* REPLACE (if(release_id IS NULL, m.real_int_rate, q.real_int_rate) AS real_int_rate)
FROM merged_quarters m
LEFT JOIN quarter_quotes q USING (index_id, yr_qtr)
