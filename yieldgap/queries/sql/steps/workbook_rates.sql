-- uses: rate_rows
SELECT index_id, yr_qtr, count(*) OVER (PARTITION BY index_id, yr_qtr) AS observations, rate_date, real_int_rate
FROM rate_rows
WHERE rate_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY index_id, yr_qtr ORDER BY rate_date DESC, row_no DESC) = 1
