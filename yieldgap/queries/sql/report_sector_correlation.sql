WITH rated AS (
    SELECT index_id, yr, real_int_rate FROM sectors WHERE sector = 'Index' AND real_int_rate IS NOT NULL
),
series AS (
    SELECT index_id, yr, sector AS name, op_pe AS x
    FROM sectors SEMI JOIN rated USING (index_id, yr)
    WHERE NOT contains(sector, 'Real_Estate')
    UNION ALL
    SELECT index_id, yr, 'real int rate', real_int_rate FROM rated
),
names AS (SELECT DISTINCT index_id, name FROM series),
measured AS (
    SELECT index_id, a.name AS series_a, b.name AS series_b, count(*) AS years,
           CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS correlation
    FROM series a
    JOIN series b USING (index_id, yr)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY index_id, a.name, b.name
),
distances AS (
    SELECT a.index_id, a.series_a, b.series_a AS series_b,
           sqrt(sum(pow(a.correlation - b.correlation, 2))) AS distance
    FROM measured a
    JOIN measured b ON b.index_id = a.index_id AND b.series_b = a.series_b
    GROUP BY a.index_id, a.series_a, b.series_a
)
SELECT index_id, series_a, series_b, coalesce(years, 0) AS years, correlation, distance
FROM (SELECT index_id, a.name AS series_a, b.name AS series_b FROM names a JOIN names b USING (index_id))
LEFT JOIN measured USING (index_id, series_a, series_b)
LEFT JOIN distances USING (index_id, series_a, series_b)
