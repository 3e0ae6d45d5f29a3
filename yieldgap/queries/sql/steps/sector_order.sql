-- uses: shown_sectors
SELECT index_id, sector, round(coalesce(sum(earnings), 0), 6) AS total,
       row_number() OVER (PARTITION BY index_id ORDER BY total DESC, min(sector_pos), sector)::INT AS sector_rank
FROM shown_sectors
GROUP BY index_id, sector
