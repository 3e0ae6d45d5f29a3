-- uses: current_targets
SELECT index_id, yr_qtr, basis, nth::INT - 1 AS position, base_price,
       base_price * pow(pow(1.05, 0.25), nth - 1) AS growing_price
FROM current_targets
