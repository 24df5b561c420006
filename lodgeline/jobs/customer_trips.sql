-- A trip is a row of nights without a gap.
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
  SELECT DISTINCT customer_id, hotel_id, booking_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM e WHERE status = 'CONFIRMED' AND check_out > check_in
), counted AS (
  SELECT customer_id, night, count(DISTINCT booking_id) AS n FROM nights GROUP BY customer_id, night
), trips AS (
  SELECT *, night - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY night) AS INTEGER) AS trip FROM counted
), spans AS (
  SELECT customer_id, trip, min(night) AS trip_start, max(night) + 1 AS trip_end, count(*) FILTER (WHERE n > 1) AS double_nights
  FROM trips GROUP BY customer_id, trip
)
SELECT s.customer_id, s.trip_start, s.trip_end, count(DISTINCT booking_id) AS n_bookings, count(DISTINCT hotel_id) AS n_hotels,
       any_value(double_nights) AS double_nights
FROM spans s JOIN nights x ON x.customer_id = s.customer_id AND x.night >= s.trip_start AND x.night < s.trip_end
GROUP BY s.customer_id, s.trip_start, s.trip_end
