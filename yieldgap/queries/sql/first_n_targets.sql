-- uses: usable_forecasts
SELECT index_id, vintage, nth::INT - 1 AS position, yr_qtr, op_eps, rep_eps FROM usable_forecasts WHERE nth <= 4
