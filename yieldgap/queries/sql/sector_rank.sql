-- uses: sector_order
SELECT index_id, sector, sector_rank, total FROM sector_order
