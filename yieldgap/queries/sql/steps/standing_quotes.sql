-- The quote that stands for each index and date.
SELECT DISTINCT ON (index_id, rate_date)
       index_id, rate_date, strftime(rate_date, '%Y-Q') || quarter(rate_date) AS yr_qtr, quote_id, real_int_rate
FROM rates
WHERE rate_date IS NOT NULL
ORDER BY quote_id DESC
