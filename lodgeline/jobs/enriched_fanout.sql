-- Booking triples emitted more than once by the star join, with the three factors.
WITH b AS (
  SELECT booking_id, customer_id, hotel_id, count(*) AS booking_rows FROM bookings WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)
  GROUP BY booking_id, customer_id, hotel_id
), c AS (
  SELECT customer_id, count(*) AS customer_rows FROM customers WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)) GROUP BY customer_id
), h AS (
  SELECT hotel_id, count(*) AS hotel_rows FROM hotels WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0) GROUP BY hotel_id
)
SELECT CAST(b.booking_id AS BIGINT) AS booking_id, CAST(b.customer_id AS BIGINT) AS customer_id,
       CAST(b.hotel_id AS BIGINT) AS hotel_id, CAST(booking_rows AS BIGINT) AS booking_rows,
       CAST(customer_rows AS BIGINT) AS customer_rows, CAST(hotel_rows AS BIGINT) AS hotel_rows,
       CAST(booking_rows * customer_rows * hotel_rows AS BIGINT) AS enriched_rows
FROM b JOIN c ON b.customer_id = c.customer_id JOIN h ON b.hotel_id = h.hotel_id
WHERE booking_rows * customer_rows * hotel_rows > 1
