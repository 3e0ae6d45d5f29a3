WITH last_final AS (
    SELECT DISTINCT ON (index_id) index_id, yr_qtr, price
    FROM actuals WHERE op_eps IS NOT NULL ORDER BY yr_qtr DESC
),
final_years AS (SELECT index_id, yr FROM sectors WHERE sector = 'Index' AND rep_eps IS NOT NULL)
SELECT i.index_id,
       (SELECT count(op_eps) FROM actuals a WHERE a.index_id = i.index_id) AS final_quarters,
       (SELECT count(*) FROM actuals a WHERE a.index_id = i.index_id AND op_eps IS NULL) AS open_quarters,
       l.yr_qtr AS last_final_quarter,
       l.price AS last_final_price,
       (SELECT count(DISTINCT vintage) FROM estimates e WHERE e.index_id = i.index_id) AS vintages,
       (SELECT max(vintage) FROM estimates e WHERE e.index_id = i.index_id) AS current_vintage,
       (SELECT count(*) FROM final_years y WHERE y.index_id = i.index_id) AS final_years,
       (SELECT max(yr) FROM final_years y WHERE y.index_id = i.index_id) AS latest_actual_year
FROM (SELECT index_id FROM actuals UNION SELECT index_id FROM estimates UNION SELECT index_id FROM sectors) i
LEFT JOIN last_final l USING (index_id)
