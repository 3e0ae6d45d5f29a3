WITH slots AS (
    SELECT index_id, row_number() OVER (PARTITION BY index_id, vintage ORDER BY yr_qtr DESC)::INT AS slot_no,
           vintage,
           {target_date: target_date, op_eps: op_eps::FLOAT, rep_eps: rep_eps::FLOAT, op_pe: op_pe::FLOAT,
            rep_pe: rep_pe::FLOAT, op_eps_12m: op_eps_12m::FLOAT, rep_eps_12m: rep_eps_12m::FLOAT,
            yr_qtr: yr_qtr} AS entry
    FROM estimates
    WHERE vintage BETWEEN '2018-Q1' AND '2025-Q4'
)
SELECT * FROM slots
PIVOT (first(entry) FOR vintage IN (
    '2018-Q1' AS v2018_q1, '2018-Q2' AS v2018_q2, '2018-Q3' AS v2018_q3, '2018-Q4' AS v2018_q4,
    '2019-Q1' AS v2019_q1, '2019-Q2' AS v2019_q2, '2019-Q3' AS v2019_q3, '2019-Q4' AS v2019_q4,
    '2020-Q1' AS v2020_q1, '2020-Q2' AS v2020_q2, '2020-Q3' AS v2020_q3, '2020-Q4' AS v2020_q4,
    '2021-Q1' AS v2021_q1, '2021-Q2' AS v2021_q2, '2021-Q3' AS v2021_q3, '2021-Q4' AS v2021_q4,
    '2022-Q1' AS v2022_q1, '2022-Q2' AS v2022_q2, '2022-Q3' AS v2022_q3, '2022-Q4' AS v2022_q4,
    '2023-Q1' AS v2023_q1, '2023-Q2' AS v2023_q2, '2023-Q3' AS v2023_q3, '2023-Q4' AS v2023_q4,
    '2024-Q1' AS v2024_q1, '2024-Q2' AS v2024_q2, '2024-Q3' AS v2024_q3, '2024-Q4' AS v2024_q4,
    '2025-Q1' AS v2025_q1, '2025-Q2' AS v2025_q2, '2025-Q3' AS v2025_q3, '2025-Q4' AS v2025_q4))
