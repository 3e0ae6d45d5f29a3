-- uses: actuals_by_basis, forward_sums
WITH ranks AS (
    SELECT yr_qtr, q, index_id, forward_eps * 100 / price - real_int_rate AS equity_premium,
           rank() OVER (PARTITION BY yr_qtr ORDER BY round(equity_premium, 6) DESC) AS premium_rank,
           count(*) OVER (PARTITION BY yr_qtr) AS ranked
    FROM actuals_by_basis
    JOIN forward_sums USING (index_id, yr_qtr, basis)
    WHERE basis = 'op' AND price <> 0 AND real_int_rate IS NOT NULL
)
SELECT r.* EXCLUDE (q), p.premium_rank - r.premium_rank AS rank_change
FROM ranks r
LEFT JOIN ranks p ON p.index_id = r.index_id AND p.q = r.q - 1
