WITH entries AS (
    SELECT index_id, entry.*, release_id, place
    FROM (SELECT *, unnest(sector_rows) AS entry, generate_subscripts(sector_rows, 1) AS place
          FROM history_releases)
    WHERE entry.yr IS NOT NULL AND entry.sector IS NOT NULL
      AND entry.sector_pos IS NOT NULL AND entry.is_index IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY index_id ORDER BY file_date DESC, release_id DESC) = 1
),
batch AS (
    SELECT DISTINCT ON (index_id, yr, sector) * EXCLUDE (place)
    FROM entries
    ANTI JOIN (SELECT index_id, yr FROM sectors WHERE is_index AND rep_eps IS NOT NULL) USING (index_id, yr)
    ORDER BY place
)
SELECT * FROM sectors ANTI JOIN batch USING (index_id, yr)
UNION ALL BY NAME
SELECT b.*, a.real_int_rate
FROM batch b
LEFT JOIN actuals a ON a.index_id = b.index_id AND a.yr_qtr = printf('%04d-Q4', b.yr)
