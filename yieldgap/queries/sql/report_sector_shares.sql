-- uses: shown_sectors, sector_order
WITH shares AS (
    SELECT index_id, yr, sector, year_label, sector_rank,
           earnings / nullif(sum(earnings) OVER (PARTITION BY index_id, yr), 0) AS share
    FROM shown_sectors
    JOIN sector_order USING (index_id, sector)
)
SELECT s.*,
       (SELECT coalesce(sum(o.share), 0) FROM shares o
        WHERE o.index_id = s.index_id AND o.yr = s.yr AND o.sector_rank < s.sector_rank) AS share_below
FROM shares s
