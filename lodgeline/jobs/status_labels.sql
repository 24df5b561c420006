-- Status codes of the bookings source with their labels and row counts.
SELECT CAST(booking_status AS INTEGER) AS booking_status, CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' WHEN 4 THEN 'INVALID' END AS status_label,
       CAST(count(*) AS BIGINT) AS n_rows
FROM bookings GROUP BY booking_status
