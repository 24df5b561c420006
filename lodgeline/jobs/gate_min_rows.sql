-- Minimum-volume check per source table with the default minimums.
WITH mins AS (
  SELECT 'hotels' AS table_name, 1 AS ord, (SELECT count(*) FROM hotels) AS n, 40 AS m
  UNION ALL SELECT 'customers', 2, (SELECT count(*) FROM customers), 150
  UNION ALL SELECT 'bookings', 3, (SELECT count(*) FROM bookings), 400
)
SELECT table_name, CAST(n AS BIGINT) AS observed, CAST(m AS BIGINT) AS threshold, (n > 0 AND n >= m) AS passed,
       CASE WHEN n = 0 THEN 'empty' WHEN n < m THEN 'too_few' ELSE 'ok' END AS reason
FROM mins
