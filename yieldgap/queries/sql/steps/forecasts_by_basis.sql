-- uses: usable_forecasts
SELECT index_id, vintage, yr_qtr, nth, 'op' AS basis, op_eps AS eps, op_eps_12m AS eps_12m FROM usable_forecasts
UNION ALL
SELECT index_id, vintage, yr_qtr, nth, 'rep', rep_eps, rep_eps_12m FROM usable_forecasts
