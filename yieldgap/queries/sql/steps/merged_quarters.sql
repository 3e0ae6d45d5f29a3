-- The stored quarters with each index's newest valid release merged in, as yet without new rates.
-- uses: released_quarters
SELECT * FROM actuals
WHERE op_eps IS NOT NULL OR index_id NOT IN (SELECT index_id FROM released_quarters)
UNION ALL BY NAME
SELECT * EXCLUDE (arrived_at, is_newest)
FROM released_quarters
ANTI JOIN (SELECT * FROM actuals WHERE op_eps IS NOT NULL) USING (index_id, yr_qtr)
WHERE is_newest
