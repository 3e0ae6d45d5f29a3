-- uses: numbered_actuals
WITH annual AS (
    SELECT a.index_id, a.yr_qtr,
           CASE WHEN count(b.div_ps) = 4 THEN sum(b.div_ps ORDER BY b.q) END AS dividends,
           CASE WHEN count(b.sales_ps) = 4 THEN sum(b.sales_ps ORDER BY b.q) END AS revenue,
           CASE WHEN count(b.capex_ps) = 4 THEN sum(b.capex_ps ORDER BY b.q) END AS capex
    FROM numbered_actuals a
    JOIN numbered_actuals b ON b.index_id = a.index_id AND b.q BETWEEN a.q - 3 AND a.q
    GROUP BY a.index_id, a.yr_qtr
)
SELECT index_id, yr_qtr,
       dividends * 100 / nullif(price, 0) AS dividend_yield,
       dividends * 100 / nullif(rep_eps_12m, 0) AS payout_pct,
       price / nullif(revenue, 0) AS price_to_revenue,
       price / nullif(bk_val_ps, 0) AS price_to_book,
       capex * 100 / nullif(revenue, 0) AS capex_pct
FROM actuals
JOIN annual USING (index_id, yr_qtr)
WHERE op_eps IS NOT NULL
