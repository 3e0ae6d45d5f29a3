-- uses: newest_targets
SELECT * FROM newest_targets
