-- uses: released_quarters, newest_targets
WITH quarters AS (
    SELECT * FROM (
        SELECT 1 AS source, * FROM actuals WHERE op_eps IS NOT NULL
        UNION ALL BY NAME
        SELECT 2 AS source, * FROM released_quarters WHERE op_eps IS NOT NULL
        UNION ALL BY NAME
        SELECT 3 AS source, * FROM released_quarters WHERE is_newest
        UNION ALL BY NAME
        SELECT 4 AS source, * FROM actuals ANTI JOIN released_quarters USING (index_id)
    )
    QUALIFY row_number() OVER (PARTITION BY index_id, yr_qtr ORDER BY source, arrived_at, release_id) = 1
), rated AS (
    SELECT q.* REPLACE (if(r.quote_id IS NULL, a.real_int_rate, r.real_int_rate) AS real_int_rate)
    FROM quarters q
    LEFT JOIN actuals a ON a.index_id = q.index_id AND a.yr_qtr = q.yr_qtr
    LEFT JOIN rates r
        ON r.index_id = q.index_id AND strftime(r.rate_date, '%Y-Q') || quarter(r.rate_date) = q.yr_qtr
        AND (q.source > 2 OR q.source = 2 AND r.arrived_at <= q.arrived_at)
    QUALIFY row_number() OVER (PARTITION BY q.index_id, q.yr_qtr ORDER BY r.rate_date DESC, r.quote_id DESC) = 1
), merged AS (
    SELECT * FROM estimates ANTI JOIN newest_targets USING (index_id, vintage)
    UNION ALL BY NAME
    SELECT * EXCLUDE (release_id) FROM newest_targets
), ahead AS (
    SELECT * FROM merged WHERE COLUMNS(*) IS NOT NULL AND yr_qtr >= vintage
    QUALIFY row_number() OVER (PARTITION BY index_id, vintage ORDER BY yr_qtr) <= 4
), sums AS (
    SELECT index_id, vintage AS yr_qtr, sum(op_eps) AS op_ahead, sum(rep_eps) AS rep_ahead
    FROM ahead GROUP BY index_id, vintage HAVING count(*) = 4
)
SELECT index_id, yr_qtr, release_id, op_eps, real_int_rate,
       if(shown, rep_eps_12m / nullif(price, 0) * 100 - real_int_rate, NULL) AS trailing_premium,
       op_ahead * 100 / nullif(price, 0) - real_int_rate AS forward_op_premium,
       rep_ahead * 100 / nullif(price, 0) - real_int_rate AS forward_rep_premium
FROM rated
LEFT JOIN (SELECT DISTINCT index_id, vintage AS yr_qtr, true AS shown FROM merged) USING (index_id, yr_qtr)
LEFT JOIN sums USING (index_id, yr_qtr)
