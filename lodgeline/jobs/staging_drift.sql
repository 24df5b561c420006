-- Per column, the values of one run less those of the other, for keys that both have.
WITH hr AS (SELECT * FROM hotels WHERE hotel_id NOT IN (SELECT hotel_id FROM hotel_changes) UNION ALL SELECT * FROM hotel_changes),
h1 AS (SELECT hotel_id AS k, * FROM hotels WHERE city IS NOT NULL AND star_rating <> 0),
h2 AS (SELECT hotel_id AS k, * FROM hr WHERE city IS NOT NULL AND star_rating <> 0),
cr AS (SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes) UNION ALL SELECT * FROM customer_changes),
c1 AS (SELECT customer_id AS k, * REPLACE (CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS signup_date) FROM customers WHERE email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)),
c2 AS (SELECT customer_id AS k, * REPLACE (CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS signup_date) FROM cr WHERE email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)),
br AS (SELECT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM booking_changes) UNION ALL SELECT * FROM booking_changes),
b1 AS (SELECT booking_id AS k, customer_id, hotel_id, CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END AS check_in, CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END AS check_out, price, currency, CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' END AS status_label FROM bookings WHERE booking_status <> 4 AND price IS NOT NULL),
b2 AS (SELECT booking_id AS k, customer_id, hotel_id, CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END AS check_in, CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END AS check_out, price, currency, CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' END AS status_label FROM br WHERE booking_status <> 4 AND price IS NOT NULL)
(SELECT 'hotels' AS table_name, 'name' AS column_name, k AS source_key, 'before' AS side, CAST(name AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h1 WHERE k IN (SELECT k FROM h2)
  EXCEPT SELECT 'hotels', 'name', k, 'before', CAST(name AS VARCHAR), CAST(NULL AS DOUBLE) FROM h2)
UNION ALL
(SELECT 'hotels' AS table_name, 'city' AS column_name, k AS source_key, 'before' AS side, CAST(city AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h1 WHERE k IN (SELECT k FROM h2)
  EXCEPT SELECT 'hotels', 'city', k, 'before', CAST(city AS VARCHAR), CAST(NULL AS DOUBLE) FROM h2)
UNION ALL
(SELECT 'hotels' AS table_name, 'country_code' AS column_name, k AS source_key, 'before' AS side, CAST(country_code AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h1 WHERE k IN (SELECT k FROM h2)
  EXCEPT SELECT 'hotels', 'country_code', k, 'before', CAST(country_code AS VARCHAR), CAST(NULL AS DOUBLE) FROM h2)
UNION ALL
(SELECT 'hotels' AS table_name, 'star_rating' AS column_name, k AS source_key, 'before' AS side, CAST(star_rating AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h1 WHERE k IN (SELECT k FROM h2)
  EXCEPT SELECT 'hotels', 'star_rating', k, 'before', CAST(star_rating AS VARCHAR), CAST(NULL AS DOUBLE) FROM h2)
UNION ALL
(SELECT 'hotels' AS table_name, 'name' AS column_name, k AS source_key, 'after' AS side, CAST(name AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h2 WHERE k IN (SELECT k FROM h1)
  EXCEPT SELECT 'hotels', 'name', k, 'after', CAST(name AS VARCHAR), CAST(NULL AS DOUBLE) FROM h1)
UNION ALL
(SELECT 'hotels' AS table_name, 'city' AS column_name, k AS source_key, 'after' AS side, CAST(city AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h2 WHERE k IN (SELECT k FROM h1)
  EXCEPT SELECT 'hotels', 'city', k, 'after', CAST(city AS VARCHAR), CAST(NULL AS DOUBLE) FROM h1)
UNION ALL
(SELECT 'hotels' AS table_name, 'country_code' AS column_name, k AS source_key, 'after' AS side, CAST(country_code AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h2 WHERE k IN (SELECT k FROM h1)
  EXCEPT SELECT 'hotels', 'country_code', k, 'after', CAST(country_code AS VARCHAR), CAST(NULL AS DOUBLE) FROM h1)
UNION ALL
(SELECT 'hotels' AS table_name, 'star_rating' AS column_name, k AS source_key, 'after' AS side, CAST(star_rating AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM h2 WHERE k IN (SELECT k FROM h1)
  EXCEPT SELECT 'hotels', 'star_rating', k, 'after', CAST(star_rating AS VARCHAR), CAST(NULL AS DOUBLE) FROM h1)
UNION ALL
(SELECT 'customers' AS table_name, 'name' AS column_name, k AS source_key, 'before' AS side, CAST(name AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c1 WHERE k IN (SELECT k FROM c2)
  EXCEPT SELECT 'customers', 'name', k, 'before', CAST(name AS VARCHAR), CAST(NULL AS DOUBLE) FROM c2)
UNION ALL
(SELECT 'customers' AS table_name, 'email' AS column_name, k AS source_key, 'before' AS side, CAST(email AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c1 WHERE k IN (SELECT k FROM c2)
  EXCEPT SELECT 'customers', 'email', k, 'before', CAST(email AS VARCHAR), CAST(NULL AS DOUBLE) FROM c2)
UNION ALL
(SELECT 'customers' AS table_name, 'signup_date' AS column_name, k AS source_key, 'before' AS side, CAST(signup_date AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c1 WHERE k IN (SELECT k FROM c2)
  EXCEPT SELECT 'customers', 'signup_date', k, 'before', CAST(signup_date AS VARCHAR), CAST(NULL AS DOUBLE) FROM c2)
UNION ALL
(SELECT 'customers' AS table_name, 'name' AS column_name, k AS source_key, 'after' AS side, CAST(name AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c2 WHERE k IN (SELECT k FROM c1)
  EXCEPT SELECT 'customers', 'name', k, 'after', CAST(name AS VARCHAR), CAST(NULL AS DOUBLE) FROM c1)
UNION ALL
(SELECT 'customers' AS table_name, 'email' AS column_name, k AS source_key, 'after' AS side, CAST(email AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c2 WHERE k IN (SELECT k FROM c1)
  EXCEPT SELECT 'customers', 'email', k, 'after', CAST(email AS VARCHAR), CAST(NULL AS DOUBLE) FROM c1)
UNION ALL
(SELECT 'customers' AS table_name, 'signup_date' AS column_name, k AS source_key, 'after' AS side, CAST(signup_date AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM c2 WHERE k IN (SELECT k FROM c1)
  EXCEPT SELECT 'customers', 'signup_date', k, 'after', CAST(signup_date AS VARCHAR), CAST(NULL AS DOUBLE) FROM c1)
UNION ALL
(SELECT 'bookings' AS table_name, 'customer_id' AS column_name, k AS source_key, 'before' AS side, CAST(customer_id AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'customer_id', k, 'before', CAST(customer_id AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'hotel_id' AS column_name, k AS source_key, 'before' AS side, CAST(hotel_id AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'hotel_id', k, 'before', CAST(hotel_id AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'check_in' AS column_name, k AS source_key, 'before' AS side, CAST(check_in AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'check_in', k, 'before', CAST(check_in AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'check_out' AS column_name, k AS source_key, 'before' AS side, CAST(check_out AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'check_out', k, 'before', CAST(check_out AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'price' AS column_name, k AS source_key, 'before' AS side, CAST(NULL AS VARCHAR) AS value, price AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'price', k, 'before', CAST(NULL AS VARCHAR), price FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'currency' AS column_name, k AS source_key, 'before' AS side, CAST(currency AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'currency', k, 'before', CAST(currency AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'status_label' AS column_name, k AS source_key, 'before' AS side, CAST(status_label AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'status_label', k, 'before', CAST(status_label AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'stay_duration' AS column_name, k AS source_key, 'before' AS side, CAST(date_diff('day', check_in, check_out) AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b1 WHERE k IN (SELECT k FROM b2)
  EXCEPT SELECT 'bookings', 'stay_duration', k, 'before', CAST(date_diff('day', check_in, check_out) AS VARCHAR), CAST(NULL AS DOUBLE) FROM b2)
UNION ALL
(SELECT 'bookings' AS table_name, 'customer_id' AS column_name, k AS source_key, 'after' AS side, CAST(customer_id AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'customer_id', k, 'after', CAST(customer_id AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'hotel_id' AS column_name, k AS source_key, 'after' AS side, CAST(hotel_id AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'hotel_id', k, 'after', CAST(hotel_id AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'check_in' AS column_name, k AS source_key, 'after' AS side, CAST(check_in AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'check_in', k, 'after', CAST(check_in AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'check_out' AS column_name, k AS source_key, 'after' AS side, CAST(check_out AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'check_out', k, 'after', CAST(check_out AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'price' AS column_name, k AS source_key, 'after' AS side, CAST(NULL AS VARCHAR) AS value, price AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'price', k, 'after', CAST(NULL AS VARCHAR), price FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'currency' AS column_name, k AS source_key, 'after' AS side, CAST(currency AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'currency', k, 'after', CAST(currency AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'status_label' AS column_name, k AS source_key, 'after' AS side, CAST(status_label AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'status_label', k, 'after', CAST(status_label AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
UNION ALL
(SELECT 'bookings' AS table_name, 'stay_duration' AS column_name, k AS source_key, 'after' AS side, CAST(date_diff('day', check_in, check_out) AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS price FROM b2 WHERE k IN (SELECT k FROM b1)
  EXCEPT SELECT 'bookings', 'stay_duration', k, 'after', CAST(date_diff('day', check_in, check_out) AS VARCHAR), CAST(NULL AS DOUBLE) FROM b1)
