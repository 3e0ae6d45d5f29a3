-- uses: numbered_actuals
WITH banded AS (
    SELECT index_id, yr_qtr, q, rep_eps_12m / nullif(price, 0) * 100 - real_int_rate AS premium,
           CASE WHEN round(premium, 6) < 2 THEN 'low' WHEN round(premium, 6) > 4 THEN 'high' ELSE 'middle' END
               AS band
    FROM numbered_actuals
    WHERE premium IS NOT NULL
),
starts AS (
    SELECT b.index_id, b.q
    FROM banded b
    ANTI JOIN banded p ON p.index_id = b.index_id AND p.q = b.q - 1 AND p.band = b.band
)
SELECT b.index_id, min(yr_qtr) AS first_quarter, max(yr_qtr) AS last_quarter, band, count(*) AS quarters,
       min(premium) AS min_premium, max(premium) AS max_premium
FROM banded b
ASOF JOIN starts s ON s.index_id = b.index_id AND b.q >= s.q
GROUP BY b.index_id, s.q, band
