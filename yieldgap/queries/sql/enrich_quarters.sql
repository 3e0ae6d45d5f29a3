-- uses: sound_files, history_rows, spots, margin_quarters, fundamentals_rows, sound_rates
WITH priced AS (
    SELECT DISTINCT ON (index_id, file_name, yr_qtr) *
    FROM (SELECT *, 0 AS source FROM history_rows
          UNION ALL BY NAME
          SELECT index_id, file_name, row_no, day AS price_date, yr_qtr, price, 1 AS source FROM spots)
    SEMI JOIN sound_files USING (index_id, file_name)
    ORDER BY source, price IS NULL, price_date DESC, row_no
)
SELECT index_id, file_name, yr_qtr, price_date, price, op_eps, rep_eps, op_pe, rep_pe, op_eps_12m, rep_eps_12m,
       real_int_rate, op_margin, div_ps, sales_ps, bk_val_ps, capex_ps, divisor
FROM priced
LEFT JOIN margin_quarters USING (index_id, file_name, yr_qtr)
LEFT JOIN (SELECT DISTINCT ON (index_id, file_name, yr_qtr) * FROM fundamentals_rows ORDER BY row_no)
    USING (index_id, file_name, yr_qtr)
LEFT JOIN sound_rates USING (index_id, yr_qtr)
