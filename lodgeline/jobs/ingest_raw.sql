-- Ingestion gate per table in order, stopping after the first failing table.
WITH mins AS (
  SELECT 'hotels' AS table_name, 1 AS ord, (SELECT count(*) FROM hotels) AS n, 40 AS m
  UNION ALL SELECT 'customers', 2, (SELECT count(*) FROM customers), 150
  UNION ALL SELECT 'bookings', 3, (SELECT count(*) FROM bookings), 400
), g AS (
  SELECT *, (n > 0 AND n >= m) AS ok FROM mins
), f AS (
  SELECT *, coalesce(sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before
  FROM g
)
SELECT table_name, CAST(n AS BIGINT) AS rows_ingested, CAST(m AS BIGINT) AS min_rows, ok AS passed,
       CASE WHEN n = 0 THEN 'empty' WHEN n < m THEN 'too_few' ELSE 'ok' END AS reason
FROM f WHERE failed_before = 0
