-- uses: shown, current_targets
SELECT index_id, yr_qtr, basis,
       s.price / nullif(s.eps_12m, 0) AS pe,
       t.base_price / nullif(t.eps_12m, 0) AS fixed_pe,
       t.base_price / nullif(t.eps_12m, 0) * pow(1.05, (t.nth - 1) / 4) AS growing_pe
FROM shown s
FULL JOIN current_targets t USING (index_id, yr_qtr, basis)
