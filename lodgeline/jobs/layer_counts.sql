-- Layer row counts per table after a migration, plus the analytics total.
WITH counts AS (
  SELECT 'hotels' AS table_name, 1 AS ord, count(*) AS source_rows, count(*) FILTER (WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) AS staging_rows,
         coalesce(sum(((CASE WHEN city IS NULL THEN 1 ELSE 0 END) + (CASE WHEN star_rating = 0 THEN 1 ELSE 0 END))), 0) AS error_rows FROM hotels
  UNION ALL
  SELECT 'customers', 2, count(*), count(*) FILTER (WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))), coalesce(sum(((CASE WHEN email IS NULL THEN 1 ELSE 0 END) + (CASE WHEN signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false) THEN 1 ELSE 0 END))), 0) FROM customers
  UNION ALL
  SELECT 'bookings', 3, count(*), count(*) FILTER (WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)), coalesce(sum((CASE WHEN booking_status = 4 THEN 1 WHEN booking_status IS NOT NULL AND price IS NULL THEN 1 ELSE 0 END)), 0) FROM bookings
), enriched AS (
  SELECT count(*) AS n
  FROM (SELECT customer_id, hotel_id FROM bookings WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)) b
  JOIN (SELECT customer_id FROM customers WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))) c ON b.customer_id = c.customer_id
  JOIN (SELECT hotel_id FROM hotels WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) h ON b.hotel_id = h.hotel_id
)
SELECT table_name, CAST(source_rows AS BIGINT) AS raw_rows, CAST(staging_rows AS BIGINT) AS staging_rows,
       CAST(error_rows AS BIGINT) AS quarantine_rows, CAST(NULL AS BIGINT) AS analytics_rows FROM counts
UNION ALL
SELECT 'bookings_enriched', NULL, NULL, NULL, CAST(n AS BIGINT) FROM enriched
