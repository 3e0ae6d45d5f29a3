-- Every file name that occurs anywhere, with the date in it.
-- uses: seen
WITH names AS (
    SELECT file_name, regexp_extract(file_name, '^[^ ]* ([^.]*)\.', 1) AS stretch
    FROM (SELECT file_name FROM file_arrivals UNION SELECT file_name FROM sheet_cells
          UNION SELECT file_name FROM seen)
)
SELECT file_name, file_name LIKE 'index-eps%.xlsx' AS is_earnings,
       CASE WHEN regexp_full_match(stretch, '\d{4} \d{1,2} \d{1,2}') AND stretch NOT LIKE '0000%'
            THEN try_strptime(stretch, '%Y %m %d')::DATE END AS file_date,
       strftime(file_date, '%Y-Q') || quarter(file_date) AS yr_qtr
FROM names
