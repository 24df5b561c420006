-- Bookings with their first matching reason.
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(customer_id AS BIGINT) AS customer_id, CAST(hotel_id AS BIGINT) AS hotel_id, check_in, check_out, price, currency, CAST(booking_status AS INTEGER) AS booking_status, CASE WHEN booking_status = 4 THEN 'invalid_status' ELSE 'null_price' END AS error_reason FROM bookings WHERE booking_status = 4 OR (booking_status IS NOT NULL AND price IS NULL)
