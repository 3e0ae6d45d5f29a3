-- uses: shown_sectors
WITH shares AS (
    SELECT index_id, yr, sector, sector_pos, coalesce(earnings, 0) AS value,
           value / sum(value) OVER (PARTITION BY index_id, yr) AS share
    FROM shown_sectors
    QUALIFY sum(value) OVER (PARTITION BY index_id, yr) > 0
),
earlier AS (SELECT index_id, yr + 1 AS yr, sector, share FROM shares),
shifts AS (
    SELECT index_id, yr, sum(abs(coalesce(s.share, 0) - coalesce(e.share, 0))) / 2 AS mix_shift
    FROM shares s
    FULL JOIN earlier e USING (index_id, yr, sector)
    GROUP BY index_id, yr
    HAVING count(e.share) > 0
)
SELECT index_id, yr, sum(share * share) AS concentration,
       first(sector ORDER BY value DESC, sector_pos, sector) AS top_sector, max(share) AS top_share, mix_shift
FROM shares
LEFT JOIN shifts USING (index_id, yr)
GROUP BY index_id, yr, mix_shift
