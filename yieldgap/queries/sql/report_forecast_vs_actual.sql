-- uses: year_forecasts
SELECT * FROM year_forecasts
