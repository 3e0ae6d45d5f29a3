-- uses: sound_files, as_of_dates, forecast_rows, sound_rates
WITH ahead AS (
    SELECT index_id, file_name,
           list_sum(list(op_eps ORDER BY yr_qtr)[:4]) AS op, list_sum(list(rep_eps ORDER BY yr_qtr)[:4]) AS rep
    FROM (SELECT DISTINCT ON (index_id, file_name, yr_qtr) * FROM forecast_rows ORDER BY row_no)
    WHERE COLUMNS(*) IS NOT NULL AND yr_qtr >= vintage
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT *, forward_eps * 100 / nullif(price, 0) AS earnings_yield, earnings_yield - real_int_rate AS equity_premium
FROM (
    SELECT index_id, file_name, unnest(['op', 'rep']) AS basis, as_of, vintage, price,
           unnest([op, rep]) AS forward_eps, real_int_rate
    FROM sound_files
    JOIN as_of_dates USING (index_id, file_name)
    LEFT JOIN ahead USING (index_id, file_name)
    LEFT JOIN (SELECT * RENAME (yr_qtr AS vintage) FROM sound_rates) USING (index_id, vintage)
)
