-- The forward operating yield of each release that has four usable targets.
-- uses: valid_forecasts, released_targets
SELECT release_id, list_sum(list(op_eps ORDER BY yr_qtr)[:4]) * 100 / nullif(price, 0) AS earnings_yield
FROM (SELECT * FROM released_targets WHERE COLUMNS(*) IS NOT NULL AND yr_qtr >= vintage)
JOIN valid_forecasts USING (release_id)
GROUP BY release_id, price
HAVING count(*) >= 4
