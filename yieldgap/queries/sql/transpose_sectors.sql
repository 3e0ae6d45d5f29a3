SELECT index_id, yr,
       max(op_eps) FILTER (sector = 'Index') AS index_op_eps,
       max(op_eps) FILTER (sector = 'Retail_Trade') AS retail_trade_op_eps,
       max(op_eps) FILTER (sector = 'Farm_Products') AS farm_products_op_eps,
       max(op_eps) FILTER (sector = 'Fuels') AS fuels_op_eps,
       max(op_eps) FILTER (sector = 'Banks') AS banks_op_eps,
       max(op_eps) FILTER (sector = 'Medicine') AS medicine_op_eps,
       max(op_eps) FILTER (sector = 'Heavy_Industry') AS heavy_industry_op_eps,
       max(op_eps) FILTER (sector = 'Software') AS software_op_eps,
       max(op_eps) FILTER (sector = 'Mining') AS mining_op_eps,
       max(op_eps) FILTER (sector = 'Real_Estate') AS real_estate_op_eps,
       max(op_eps) FILTER (sector = 'Media') AS media_op_eps,
       max(op_eps) FILTER (sector = 'Power_and_Water') AS power_and_water_op_eps,
       max(op_pe) FILTER (sector = 'Index') AS index_op_pe,
       max(op_pe) FILTER (sector = 'Retail_Trade') AS retail_trade_op_pe,
       max(op_pe) FILTER (sector = 'Farm_Products') AS farm_products_op_pe,
       max(op_pe) FILTER (sector = 'Fuels') AS fuels_op_pe,
       max(op_pe) FILTER (sector = 'Banks') AS banks_op_pe,
       max(op_pe) FILTER (sector = 'Medicine') AS medicine_op_pe,
       max(op_pe) FILTER (sector = 'Heavy_Industry') AS heavy_industry_op_pe,
       max(op_pe) FILTER (sector = 'Software') AS software_op_pe,
       max(op_pe) FILTER (sector = 'Mining') AS mining_op_pe,
       max(op_pe) FILTER (sector = 'Real_Estate') AS real_estate_op_pe,
       max(op_pe) FILTER (sector = 'Media') AS media_op_pe,
       max(op_pe) FILTER (sector = 'Power_and_Water') AS power_and_water_op_pe,
       max(rep_eps) FILTER (sector = 'Index') AS index_rep_eps,
       max(rep_eps) FILTER (sector = 'Retail_Trade') AS retail_trade_rep_eps,
       max(rep_eps) FILTER (sector = 'Farm_Products') AS farm_products_rep_eps,
       max(rep_eps) FILTER (sector = 'Fuels') AS fuels_rep_eps,
       max(rep_eps) FILTER (sector = 'Banks') AS banks_rep_eps,
       max(rep_eps) FILTER (sector = 'Medicine') AS medicine_rep_eps,
       max(rep_eps) FILTER (sector = 'Heavy_Industry') AS heavy_industry_rep_eps,
       max(rep_eps) FILTER (sector = 'Software') AS software_rep_eps,
       max(rep_eps) FILTER (sector = 'Mining') AS mining_rep_eps,
       max(rep_eps) FILTER (sector = 'Real_Estate') AS real_estate_rep_eps,
       max(rep_eps) FILTER (sector = 'Media') AS media_rep_eps,
       max(rep_eps) FILTER (sector = 'Power_and_Water') AS power_and_water_rep_eps,
       max(rep_pe) FILTER (sector = 'Index') AS index_rep_pe,
       max(rep_pe) FILTER (sector = 'Retail_Trade') AS retail_trade_rep_pe,
       max(rep_pe) FILTER (sector = 'Farm_Products') AS farm_products_rep_pe,
       max(rep_pe) FILTER (sector = 'Fuels') AS fuels_rep_pe,
       max(rep_pe) FILTER (sector = 'Banks') AS banks_rep_pe,
       max(rep_pe) FILTER (sector = 'Medicine') AS medicine_rep_pe,
       max(rep_pe) FILTER (sector = 'Heavy_Industry') AS heavy_industry_rep_pe,
       max(rep_pe) FILTER (sector = 'Software') AS software_rep_pe,
       max(rep_pe) FILTER (sector = 'Mining') AS mining_rep_pe,
       max(rep_pe) FILTER (sector = 'Real_Estate') AS real_estate_rep_pe,
       max(rep_pe) FILTER (sector = 'Media') AS media_rep_pe,
       max(rep_pe) FILTER (sector = 'Power_and_Water') AS power_and_water_rep_pe,
       max(real_int_rate) FILTER (sector = 'Index') AS real_int_rate
FROM sectors
GROUP BY index_id, yr
