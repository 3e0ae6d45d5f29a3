-- uses: merged_quarters
SELECT index_id, yr_qtr,
       CASE WHEN o.yr_qtr IS NULL THEN 'added'
            WHEN n.yr_qtr IS NULL THEN 'dropped'
            WHEN o.op_eps IS NULL AND n.op_eps IS NOT NULL THEN 'finalised'
            WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' END AS change_kind,
       o.price AS old_price, n.price AS new_price, n.op_eps AS new_op_eps
FROM actuals o
FULL JOIN merged_quarters n USING (index_id, yr_qtr)
WHERE change_kind IS NOT NULL
