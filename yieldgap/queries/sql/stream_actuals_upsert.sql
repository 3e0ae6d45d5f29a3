-- uses: released_quarters
SELECT * EXCLUDE (source, real_int_rate, arrived_at, is_newest)
FROM (
    SELECT 1 AS source, * FROM actuals WHERE op_eps IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS source, * FROM released_quarters WHERE op_eps IS NOT NULL
    UNION ALL BY NAME
    SELECT 3 AS source, * FROM released_quarters WHERE is_newest
    UNION ALL BY NAME
    SELECT 4 AS source, * FROM actuals ANTI JOIN released_quarters USING (index_id)
)
QUALIFY row_number() OVER (PARTITION BY index_id, yr_qtr ORDER BY source, arrived_at, release_id) = 1
