-- uses: unseen, used
SELECT index_id, file_name, file_date, first_arrived_at,
       CASE WHEN file_date IS NOT NULL
            THEN EXISTS (SELECT 1 FROM used u WHERE u.index_id = n.index_id AND u.file_date > n.file_date)
       END AS is_backfill
FROM unseen n
