-- uses: spots
SELECT index_id, file_name, day AS as_of, yr_qtr AS vintage, price FROM spots WHERE spot_no = 1
