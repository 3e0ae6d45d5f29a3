-- uses: quarter_quotes
SELECT index_id, yr_qtr, quote_id, rate_date,
       if(quote_id IS NULL, a.real_int_rate, q.real_int_rate) AS real_int_rate
FROM actuals a
LEFT JOIN quarter_quotes q USING (index_id, yr_qtr)
WHERE op_eps IS NULL
