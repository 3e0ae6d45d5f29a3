-- uses: arrived
SELECT index_id, dense_rank() OVER (PARTITION BY index_id ORDER BY yr_qtr DESC)::INT AS recency,
       yr_qtr, file_name, file_date
FROM arrived
WHERE file_date IS NOT NULL
QUALIFY recency <= 4
    AND row_number() OVER (PARTITION BY index_id, yr_qtr ORDER BY file_date DESC, file_name DESC) = 1
