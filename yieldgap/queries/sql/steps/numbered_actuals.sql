-- Stored quarters with a running number q.
SELECT *, left(yr_qtr, 4)::INT * 4 + right(yr_qtr, 1)::INT - 1 AS q FROM actuals
