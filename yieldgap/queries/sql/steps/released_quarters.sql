-- One entry per quarter of each valid history release.
WITH valid AS (
    SELECT DISTINCT ON (release_id) *,
           rank() OVER (PARTITION BY index_id ORDER BY file_date DESC, release_id DESC) = 1 AS is_newest
    FROM history_releases
    WHERE len(quarter_rows) > 0 AND len([q FOR q IN quarter_rows IF q.price_date IS NULL]) = 0
)
SELECT index_id, strftime(entry.price_date, '%Y-Q') || quarter(entry.price_date) AS yr_qtr, entry.*,
       release_id, arrived_at, is_newest
FROM (SELECT *, unnest(quarter_rows) AS entry, generate_subscripts(quarter_rows, 1) AS place FROM valid)
QUALIFY row_number() OVER (
    PARTITION BY release_id, yr_qtr
    ORDER BY entry.op_eps IS NULL, entry.price IS NULL, entry.price_date DESC, place) = 1
