-- uses: arrived
SELECT * FROM arrived
