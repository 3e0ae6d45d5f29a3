-- uses: year_forecasts
SELECT * FROM year_forecasts
PIVOT (max(forecast) FOR target_year IN (
    2018 AS y2018, 2019 AS y2019, 2020 AS y2020, 2021 AS y2021, 2022 AS y2022,
    2023 AS y2023, 2024 AS y2024, 2025 AS y2025, 2026 AS y2026))
