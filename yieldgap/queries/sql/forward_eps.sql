-- uses: usable_forecasts
WITH four AS (
    SELECT index_id, vintage, sum(op_eps) AS fwd_op_eps, sum(rep_eps) AS fwd_rep_eps,
           min(yr_qtr) AS first_target, max(yr_qtr) AS fourth_target,
           bool_and(left(yr_qtr, 4)::INT * 4 + right(yr_qtr, 1)::INT
                    = left(vintage, 4)::INT * 4 + right(vintage, 1)::INT + nth - 1) AS consecutive
    FROM usable_forecasts
    WHERE nth <= 4
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT index_id, vintage, coalesce(targets, 0) AS usable_targets, four.* EXCLUDE (index_id, vintage)
FROM (SELECT DISTINCT index_id, vintage FROM estimates)
LEFT JOIN (SELECT index_id, vintage, count(*) AS targets FROM usable_forecasts GROUP BY ALL)
    USING (index_id, vintage)
LEFT JOIN four USING (index_id, vintage)
