-- uses: file_dates
SELECT index_id, file_name, file_date, yr_qtr,
       min(arrived_at) AS first_arrived_at, count(DISTINCT arrival_id) AS drops
FROM file_arrivals
JOIN file_dates USING (file_name)
WHERE is_earnings
GROUP BY ALL
