-- The fields of each struct in the packed forecasts.
SELECT index_id, vintage, slot_no, yr_qtr, target_date, COLUMNS('^(op|rep)_')::DOUBLE
FROM (
    SELECT index_id, name[2:5] || '-Q' || name[8] AS vintage, slot_no, entry.*
    FROM packed_estimates UNPIVOT (entry FOR name IN (COLUMNS('^v\d{4}_q[1-4]$')))
)
