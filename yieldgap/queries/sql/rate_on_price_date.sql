-- uses: standing_quotes
SELECT a.index_id, a.yr_qtr, price_date, rate_date, q.real_int_rate AS quoted_rate,
       (price_date - rate_date)::INT AS age_days, a.real_int_rate - q.real_int_rate AS rate_gap
FROM actuals a
LEFT JOIN standing_quotes q
  ON q.index_id = a.index_id AND q.rate_date <= a.price_date AND q.real_int_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.index_id, a.yr_qtr ORDER BY rate_date DESC) = 1
