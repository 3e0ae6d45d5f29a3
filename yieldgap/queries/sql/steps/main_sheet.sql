-- uses: filled
SELECT * FROM filled WHERE sheet = 'ESTIMATES&PEs'
