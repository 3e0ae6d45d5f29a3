-- uses: valid_forecasts, release_yields, standing_quotes
SELECT index_id, release_id, as_of, rate_date, real_int_rate, earnings_yield,
       earnings_yield - real_int_rate AS equity_premium
FROM (SELECT DISTINCT ON (index_id) * FROM valid_forecasts ORDER BY file_date DESC, release_id DESC)
LEFT JOIN (SELECT DISTINCT ON (index_id) * FROM standing_quotes ORDER BY rate_date DESC) USING (index_id)
LEFT JOIN release_yields USING (release_id)
