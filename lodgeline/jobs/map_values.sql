-- Each booking's status with its label.
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(booking_status AS INTEGER) AS booking_status, CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' WHEN 4 THEN 'INVALID' END AS status_label FROM bookings
