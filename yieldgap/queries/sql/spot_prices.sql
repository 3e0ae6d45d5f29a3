-- uses: spots
SELECT index_id, file_name, spot_no, day AS price_date, yr_qtr, price FROM spots WHERE day IS NOT NULL
