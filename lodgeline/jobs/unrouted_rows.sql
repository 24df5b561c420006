-- Rows that are neither clean nor quarantined under the three tables' rules.
SELECT 'hotels' AS table_name, CAST(hotel_id AS BIGINT) AS source_key, 'null_star_rating' AS reason
FROM hotels WHERE city IS NOT NULL AND star_rating IS NULL
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), 'null_signup_date'
FROM customers WHERE email IS NOT NULL AND signup_date IS NULL
UNION ALL
SELECT 'bookings', CAST(booking_id AS BIGINT), 'null_status'
FROM bookings WHERE booking_status IS NULL
