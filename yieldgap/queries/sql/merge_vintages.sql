-- uses: newest_targets
SELECT * FROM estimates ANTI JOIN newest_targets USING (index_id, vintage)
UNION ALL BY NAME
SELECT * FROM newest_targets
