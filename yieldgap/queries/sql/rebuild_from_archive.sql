-- uses: earnings_files, sound_files, sound_rates, history_rows, spots, annual_headers, forecast_rows
WITH winners AS (
    SELECT DISTINCT ON (index_id, file_quarter) *,
           row_number() OVER (PARTITION BY index_id ORDER BY file_date DESC, file_name DESC) AS age
    FROM sound_files SEMI JOIN sound_rates USING (index_id)
    ORDER BY age
),
targets AS (
    SELECT index_id, vintage, op_eps
    FROM forecast_rows JOIN winners USING (index_id, file_name)
    QUALIFY age = min(age) OVER (PARTITION BY index_id, vintage)
        AND row_no = min(row_no) OVER (PARTITION BY index_id, file_name, yr_qtr)
),
priced AS (SELECT index_id, file_name, yr_qtr FROM history_rows UNION SELECT index_id, file_name, yr_qtr FROM spots)
SELECT w.index_id, w.file_name AS latest_used_file,
       (SELECT count(*) FROM earnings_files o WHERE o.index_id = w.index_id) AS seen_files,
       (SELECT count(*) FROM winners o WHERE o.index_id = w.index_id) AS used_files,
       (SELECT count(*) FROM priced o WHERE o.index_id = w.index_id AND o.file_name = w.file_name) AS quarters,
       (SELECT count(*) FROM annual_headers o WHERE o.index_id = w.index_id AND o.file_name = w.file_name)
           AS sector_years,
       count(DISTINCT vintage) AS vintages, count(*) AS forecast_rows, sum(op_eps) AS forecast_op_eps
FROM winners w
JOIN targets USING (index_id)
WHERE age = 1
GROUP BY w.index_id, w.file_name
