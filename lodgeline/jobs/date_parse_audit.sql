-- Distinct non-NULL date strings that are not exact yyyyMMdd dates, with counts.
WITH v AS (
  SELECT 'customers' AS t, 'signup_date' AS c, signup_date AS s FROM customers
  UNION ALL SELECT 'bookings', 'check_in', check_in FROM bookings
  UNION ALL SELECT 'bookings', 'check_out', check_out FROM bookings
)
SELECT t AS table_name, c AS column_name, s AS raw_value, CAST(count(*) AS BIGINT) AS n_rows
FROM v WHERE s IS NOT NULL AND NOT coalesce(regexp_full_match(s, '[0-9]{8}') AND try_strptime(s, '%Y%m%d') IS NOT NULL, false)
GROUP BY t, c, s
