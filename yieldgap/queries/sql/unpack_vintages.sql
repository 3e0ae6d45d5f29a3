-- uses: packed_entries
SELECT * EXCLUDE (known), known = 8 AND yr_qtr >= vintage AS usable
FROM (
    SELECT *, (yr_qtr IS NOT NULL)::INT + (target_date IS NOT NULL)::INT
              + list_count([op_eps, rep_eps, op_pe, rep_pe, op_eps_12m, rep_eps_12m]) AS known
    FROM packed_entries
)
WHERE known > 0
