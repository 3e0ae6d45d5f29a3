-- uses: released_quarters
WITH stored AS (
    UNPIVOT (SELECT * EXCLUDE (price_date, real_int_rate) FROM actuals)
    ON COLUMNS(* EXCLUDE (index_id, yr_qtr)) INTO NAME figure VALUE stored_value
),
released AS (
    UNPIVOT (
        SELECT * EXCLUDE (price_date, arrived_at, is_newest)
        FROM released_quarters
        SEMI JOIN (SELECT * FROM actuals WHERE op_eps IS NOT NULL) USING (index_id, yr_qtr)
        WHERE is_newest AND op_eps IS NOT NULL
    )
    ON COLUMNS(* EXCLUDE (index_id, yr_qtr, release_id)) INTO NAME figure VALUE released_value
)
SELECT index_id, yr_qtr, figure, release_id, stored_value, released_value,
       if(stored_value IS NULL, 'filled', 'revised') AS change_kind
FROM released
LEFT JOIN stored USING (index_id, yr_qtr, figure)
WHERE stored_value IS NULL OR stored_value <> released_value
