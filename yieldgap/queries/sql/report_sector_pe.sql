-- uses: shown_sectors
SELECT index_id, yr, sector, year_label, replace(sector, '_', ' ') AS sector_label, op_pe, index_op_pe
FROM shown_sectors
