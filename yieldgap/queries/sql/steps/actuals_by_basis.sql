-- uses: numbered_actuals
SELECT index_id, yr_qtr, q, price, real_int_rate, 'op' AS basis, op_eps AS eps, op_eps_12m AS eps_12m
FROM numbered_actuals
UNION ALL
SELECT index_id, yr_qtr, q, price, real_int_rate, 'rep', rep_eps, rep_eps_12m
FROM numbered_actuals
