-- Every rejected key and reason before and after the corrections.
WITH hr AS (SELECT * FROM hotels WHERE hotel_id NOT IN (SELECT hotel_id FROM hotel_changes) UNION ALL SELECT * FROM hotel_changes),
cr AS (SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes) UNION ALL SELECT * FROM customer_changes),
br AS (SELECT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM booking_changes) UNION ALL SELECT * FROM booking_changes),
q AS (
  SELECT 'hotels' AS t, hotel_id AS k, 'null_city' AS r, true AS one, false AS two FROM hotels WHERE city IS NULL
  UNION ALL SELECT 'hotels', hotel_id, 'null_city', false, true FROM hr WHERE city IS NULL
  UNION ALL SELECT 'hotels' AS t, hotel_id AS k, 'invalid_star_rating' AS r, true AS one, false AS two FROM hotels WHERE star_rating = 0
  UNION ALL SELECT 'hotels', hotel_id, 'invalid_star_rating', false, true FROM hr WHERE star_rating = 0
  UNION ALL SELECT 'customers' AS t, customer_id AS k, 'null_email' AS r, true AS one, false AS two FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers', customer_id, 'null_email', false, true FROM cr WHERE email IS NULL
  UNION ALL SELECT 'customers' AS t, customer_id AS k, 'invalid_date_format' AS r, true AS one, false AS two FROM customers WHERE signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)
  UNION ALL SELECT 'customers', customer_id, 'invalid_date_format', false, true FROM cr WHERE signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)
  UNION ALL SELECT 'bookings' AS t, booking_id AS k, 'invalid_status' AS r, true AS one, false AS two FROM bookings WHERE booking_status = 4
  UNION ALL SELECT 'bookings', booking_id, 'invalid_status', false, true FROM br WHERE booking_status = 4
  UNION ALL SELECT 'bookings' AS t, booking_id AS k, 'null_price' AS r, true AS one, false AS two FROM bookings WHERE booking_status <> 4 AND price IS NULL
  UNION ALL SELECT 'bookings', booking_id, 'null_price', false, true FROM br WHERE booking_status <> 4 AND price IS NULL
),
clean AS (
  SELECT 'hotels' AS t, k FROM (SELECT hotel_id AS k, * FROM hr WHERE city IS NOT NULL AND star_rating <> 0)
  UNION ALL SELECT 'customers' AS t, k FROM (SELECT customer_id AS k, * REPLACE (CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS signup_date) FROM cr WHERE email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))
  UNION ALL SELECT 'bookings' AS t, k FROM (SELECT booking_id AS k, customer_id, hotel_id, CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END AS check_in, CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END AS check_out, price, currency, CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' END AS status_label FROM br WHERE booking_status <> 4 AND price IS NOT NULL)
)
SELECT t AS table_name, k AS source_key, r AS error_reason,
       CASE WHEN bool_or(one) AND bool_or(two) THEN 'open' WHEN bool_or(one) THEN 'resolved' ELSE 'new' END AS status,
       (t, k) IN (SELECT (t, k) FROM clean) AS now_clean
FROM q GROUP BY t, k, r
