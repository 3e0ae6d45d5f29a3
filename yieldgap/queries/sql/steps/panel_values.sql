-- One row for each value in the wide sector panels.
SELECT index_id, yr, real_int_rate, value,
       regexp_extract(name, '^(.*)_((op|rep)_(eps|pe))$', 1) AS series,
       regexp_extract(name, '^(.*)_((op|rep)_(eps|pe))$', 2) AS measure
FROM sector_panels UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_(eps|pe)$')))
