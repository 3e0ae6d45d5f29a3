-- The usable targets of each index's greatest vintage, with the base price.
-- uses: forecasts_by_basis, base_prices
SELECT f.*, b.base_price
FROM forecasts_by_basis f
LEFT JOIN base_prices b USING (index_id, basis)
WHERE f.vintage = (SELECT max(e.vintage) FROM estimates e WHERE e.index_id = f.index_id)
