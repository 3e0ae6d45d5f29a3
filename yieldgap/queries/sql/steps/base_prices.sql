-- uses: shown
SELECT DISTINCT ON (index_id, basis) index_id, basis, price AS base_price
FROM shown
WHERE eps_12m IS NOT NULL
ORDER BY yr_qtr DESC
