-- uses: valid_forecasts, release_yields, standing_quotes
WITH days AS (
    SELECT q.index_id, rate_date, first(release_id ORDER BY as_of DESC, release_id DESC) AS release_id,
           real_int_rate
    FROM standing_quotes q
    LEFT JOIN valid_forecasts f ON f.index_id = q.index_id AND f.as_of <= q.rate_date
    GROUP BY q.index_id, rate_date, real_int_rate
)
SELECT days.*, earnings_yield, earnings_yield - real_int_rate AS equity_premium
FROM days
LEFT JOIN release_yields USING (release_id)
