-- uses: forward_sums, numbered_actuals
WITH premiums AS (
    SELECT 'forward_' || basis AS premium_kind, index_id, yr_qtr,
           forward_eps * 100 / nullif(price, 0) - real_int_rate AS premium
    FROM actuals JOIN forward_sums USING (index_id, yr_qtr)
    UNION ALL
    SELECT 'trailing', index_id, yr_qtr, rep_eps_12m / nullif(price, 0) * 100 - real_int_rate
    FROM actuals SEMI JOIN (SELECT index_id, vintage AS yr_qtr FROM estimates) USING (index_id, yr_qtr)
), gains AS (
    SELECT a.index_id, a.yr_qtr, arg_max_null(b.price, b.yr_qtr) AS last_price,
           (last_price - a.price + sum(b.div_ps)) * 100 / a.price AS gain
    FROM numbered_actuals a
    JOIN numbered_actuals b ON b.index_id = a.index_id AND b.q - a.q BETWEEN 1 AND 4
    GROUP BY a.index_id, a.yr_qtr, a.price
    HAVING count(b.div_ps) = 4 AND a.price > 0 AND last_price > 0
), members AS (
    SELECT *,
           (1 + 5 * (rank() OVER (everyone ORDER BY round(premium, 6)) - 1) // count(*) OVER everyone)::INT AS quintile,
           avg(gain) OVER everyone AS market
    FROM premiums LEFT JOIN gains USING (index_id, yr_qtr)
    WHERE premium IS NOT NULL
    WINDOW everyone AS (PARTITION BY premium_kind, yr_qtr)
)
SELECT premium_kind, yr_qtr, quintile, count(*) AS indices, avg(premium) AS mean_premium, count(gain) AS with_return,
       avg(gain) AS mean_return, avg(gain) - max(market) AS relative_return
FROM members
GROUP BY premium_kind, yr_qtr, quintile
