-- Every night of every confirmed stay, counted by distinct booking.
WITH e AS (
  SELECT b.booking_id, b.customer_id, b.hotel_id, b.price, b.currency,
         CASE WHEN regexp_full_match(b.check_in, '[0-9]{8}') THEN CAST(try_strptime(b.check_in, '%Y%m%d') AS DATE) END AS check_in,
         CASE WHEN regexp_full_match(b.check_out, '[0-9]{8}') THEN CAST(try_strptime(b.check_out, '%Y%m%d') AS DATE) END AS check_out,
         CASE b.booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' END AS status
  FROM bookings b
  WHERE b.booking_status IS NOT NULL AND b.booking_status <> 4 AND b.price IS NOT NULL
    AND b.customer_id IN (SELECT customer_id FROM customers WHERE email IS NOT NULL
                            AND regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL)
    AND b.hotel_id IN (SELECT hotel_id FROM hotels WHERE city IS NOT NULL AND star_rating <> 0)
), nights AS (
  SELECT hotel_id, booking_id, check_in, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM e WHERE status = 'CONFIRMED' AND check_out > check_in
)
SELECT hotel_id, night, count(DISTINCT booking_id) AS bookings_in_house,
       count(DISTINCT booking_id) FILTER (WHERE check_in = night) AS arrivals
FROM nights GROUP BY hotel_id, night
