-- NULL count of every source column, before cleaning.
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, null_count, row_count FROM (
SELECT 'hotels' AS table_name, 1 AS position, 'hotel_id' AS column_name, CAST(count(*) FILTER (WHERE hotel_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 2 AS position, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 3 AS position, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 4 AS position, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 5 AS position, 'star_rating' AS column_name, CAST(count(*) FILTER (WHERE star_rating IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL
SELECT 'customers' AS table_name, 1 AS position, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 2 AS position, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 3 AS position, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 4 AS position, 'signup_date' AS column_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'bookings' AS table_name, 1 AS position, 'booking_id' AS column_name, CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 2 AS position, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 3 AS position, 'hotel_id' AS column_name, CAST(count(*) FILTER (WHERE hotel_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 4 AS position, 'check_in' AS column_name, CAST(count(*) FILTER (WHERE check_in IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 5 AS position, 'check_out' AS column_name, CAST(count(*) FILTER (WHERE check_out IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 6 AS position, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 7 AS position, 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 8 AS position, 'booking_status' AS column_name, CAST(count(*) FILTER (WHERE booking_status IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM bookings
)
