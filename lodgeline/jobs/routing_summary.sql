-- How each source table's rows split into clean, rejected and unrouted.
WITH h AS (
  SELECT (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0) AS clean,
         (CASE WHEN city IS NULL THEN 1 ELSE 0 END) + (CASE WHEN star_rating = 0 THEN 1 ELSE 0 END) AS n
  FROM hotels
), c AS (
  SELECT coalesce(email IS NOT NULL AND regexp_full_match(signup_date, '[0-9]{8}')
          AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false) AS clean,
         (CASE WHEN email IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN signup_date IS NOT NULL AND NOT (regexp_full_match(signup_date, '[0-9]{8}')
                 AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL) THEN 1 ELSE 0 END) AS n
  FROM customers
), b AS (
  SELECT (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL) AS clean,
         CASE WHEN booking_status = 4 THEN 1
              WHEN booking_status IS NOT NULL AND price IS NULL THEN 1 ELSE 0 END AS n
  FROM bookings
), s AS (
  SELECT 'hotels' AS table_name, * FROM h
  UNION ALL SELECT 'customers', * FROM c
  UNION ALL SELECT 'bookings', * FROM b
)
SELECT table_name,
       CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE clean) AS BIGINT) AS clean_rows,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS error_records,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS two_reason_rows,
       CAST(count(*) FILTER (WHERE NOT clean AND n = 0) AS BIGINT) AS unrouted_rows
FROM s GROUP BY table_name
