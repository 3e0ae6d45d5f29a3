-- uses: shown, forward_sums
SELECT index_id, yr_qtr, basis,
       forward_eps * 100 / nullif(price, 0) AS earnings_yield,
       earnings_yield - real_int_rate AS equity_premium,
       real_int_rate
FROM shown
LEFT JOIN forward_sums USING (index_id, yr_qtr, basis)
