-- uses: panel_values
WITH names AS (
    SELECT unnest(['Index', 'Retail_Trade', 'Farm_Products', 'Fuels', 'Banks', 'Medicine', 'Heavy_Industry',
                   'Software', 'Mining', 'Real_Estate', 'Media', 'Power_and_Water']) AS sector,
           unnest(range(12))::INT AS sector_pos
)
SELECT index_id, yr::INT AS yr, sector, sector_pos, sector = 'Index' AS is_index,
       max(value::DOUBLE) FILTER (measure = 'op_eps') AS op_eps,
       max(value::DOUBLE) FILTER (measure = 'op_pe') AS op_pe,
       max(value::DOUBLE) FILTER (measure = 'rep_eps') AS rep_eps,
       max(value::DOUBLE) FILTER (measure = 'rep_pe') AS rep_pe,
       real_int_rate::DOUBLE AS real_int_rate
FROM panel_values
JOIN names ON lower(sector) = series
GROUP BY ALL
