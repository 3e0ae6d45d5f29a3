SELECT index_id, yr_qtr,
       op_margin * 100 AS margin,
       try_cast(trunc(rep_eps_12m / nullif(op_eps_12m, 0) * 100) AS INT) AS quality,
       rep_eps_12m / nullif(price, 0) * 100 - real_int_rate AS premium
FROM actuals a
WHERE EXISTS (SELECT 1 FROM estimates e WHERE e.index_id = a.index_id AND e.vintage = a.yr_qtr)
