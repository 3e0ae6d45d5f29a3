-- uses: arrived
SELECT index_id, yr_qtr, count(*) AS files,
       first(file_name ORDER BY a.file_date DESC, file_name DESC) AS newest_file,
       max(a.file_date) AS file_date,
       count(*) FILTER (make_timestamp(epoch_us(first_arrived_at))::DATE - a.file_date > 7) AS late_files
FROM arrived a
WHERE a.file_date IS NOT NULL
GROUP BY index_id, yr_qtr
