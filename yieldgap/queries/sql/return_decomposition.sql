-- uses: actuals_by_basis
SELECT a.index_id, a.yr_qtr, a.basis,
       a.price / b.price AS price_factor,
       a.eps_12m / b.eps_12m AS eps_factor,
       price_factor / eps_factor AS pe_factor
FROM actuals_by_basis a
JOIN actuals_by_basis b ON b.index_id = a.index_id AND b.basis = a.basis AND b.q = a.q - 4
WHERE a.price > 0 AND b.price > 0 AND a.eps_12m > 0 AND b.eps_12m > 0
