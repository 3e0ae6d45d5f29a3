-- uses: earnings_files, label_rows, history_rows
WITH newest AS (
    SELECT DISTINCT ON (index_id) index_id, file_name
    FROM earnings_files JOIN label_rows USING (index_id, file_name)
    WHERE anchor = 'actuals' AND file_date IS NOT NULL
    ORDER BY file_date DESC, file_name DESC
),
lengths AS (
    SELECT index_id, file_name, count(row_no) AS history_rows
    FROM newest LEFT JOIN history_rows USING (index_id, file_name) GROUP BY ALL
)
SELECT * FROM lengths
JOIN (SELECT index_id, count(op_eps) AS final_quarters FROM actuals GROUP BY ALL) USING (index_id)
WHERE history_rows < final_quarters
