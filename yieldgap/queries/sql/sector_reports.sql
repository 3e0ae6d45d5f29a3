-- uses: sector_order
SELECT index_id,
       max(yr) FILTER (is_index AND rep_eps IS NOT NULL) AS latest_actual_year,
       min(yr) AS first_year,
       max(yr) AS last_year,
       count(DISTINCT yr) - count(rep_eps) FILTER (is_index) AS estimated_years,
       count(real_int_rate) FILTER (is_index) AS correlation_years,
       count(DISTINCT sector) FILTER (NOT is_index) AS sector_count,
       (SELECT o.sector FROM sector_order o WHERE o.index_id = s.index_id AND sector_rank = 1) AS largest_sector
FROM sectors s
WHERE NOT contains(sector, 'Real_Estate')
GROUP BY index_id
