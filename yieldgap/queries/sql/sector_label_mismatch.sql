-- uses: sector_names
SELECT index_id, file_name, sector_pos, op.sector AS op_sector, rep.sector AS rep_sector
FROM (SELECT *, row_no - 8 AS sector_pos FROM sector_names WHERE row_no BETWEEN 9 AND 19) op
FULL JOIN (SELECT *, row_no - 63 AS sector_pos FROM sector_names WHERE row_no BETWEEN 64 AND 74) rep
    USING (index_id, file_name, sector_pos)
WHERE op.sector IS DISTINCT FROM rep.sector
