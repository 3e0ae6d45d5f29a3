-- uses: standing_quotes
SELECT *, count(*) OVER (PARTITION BY index_id, yr_qtr) AS quoted_days
FROM standing_quotes
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY index_id, yr_qtr)
