-- Quarantine records and distinct keys per table and reason.
WITH r AS (
  SELECT 'hotels' AS t, hotel_id AS k, 'null_city' AS reason FROM hotels WHERE city IS NULL
  UNION ALL SELECT 'hotels', hotel_id, 'invalid_star_rating' FROM hotels WHERE star_rating = 0
  UNION ALL SELECT 'customers', customer_id, 'null_email' FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers', customer_id, 'invalid_date_format' FROM customers
            WHERE signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)
  UNION ALL SELECT 'bookings', booking_id, 'invalid_status' FROM bookings WHERE booking_status = 4
  UNION ALL SELECT 'bookings', booking_id, 'null_price' FROM bookings
            WHERE price IS NULL AND booking_status IS NOT NULL AND booking_status <> 4
)
SELECT t AS table_name, reason AS error_reason, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys
FROM r GROUP BY t, reason
