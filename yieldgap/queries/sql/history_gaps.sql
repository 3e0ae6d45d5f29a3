-- uses: numbered_actuals
WITH finals AS (SELECT index_id, q FROM numbered_actuals WHERE op_eps IS NOT NULL),
gaps AS (
    SELECT a.index_id, a.q + 1 AS first_q, min(b.q) - 1 AS last_q
    FROM finals a
    JOIN finals b ON b.index_id = a.index_id AND b.q > a.q
    GROUP BY a.index_id, a.q
)
SELECT index_id,
       printf('%04d-Q%d', first_q // 4, first_q % 4 + 1) AS first_quarter,
       printf('%04d-Q%d', last_q // 4, last_q % 4 + 1) AS last_quarter,
       last_q - first_q + 1 AS quarters,
       (SELECT count(*) FROM numbered_actuals a WHERE a.index_id = g.index_id AND a.q BETWEEN first_q AND last_q)
           AS open_rows
FROM gaps g
WHERE last_q >= first_q
