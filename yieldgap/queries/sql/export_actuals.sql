SELECT index_id, yr_qtr, price_date, COLUMNS(* EXCLUDE (index_id, yr_qtr, price_date))::FLOAT FROM actuals
