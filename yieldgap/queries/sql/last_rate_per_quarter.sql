-- uses: quarter_quotes
SELECT index_id, yr_qtr, rate_date, real_int_rate, quoted_days FROM quarter_quotes
