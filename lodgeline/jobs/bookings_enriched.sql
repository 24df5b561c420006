-- Clean bookings joined to clean customers and clean hotels, sixteen columns.
WITH b AS (
  SELECT *,
         CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END AS d_in,
         CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END AS d_out
  FROM bookings
  WHERE booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL
), c AS (
  SELECT customer_id, name, email, CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS signup_date
  FROM customers
  WHERE email IS NOT NULL AND regexp_full_match(signup_date, '[0-9]{8}')
    AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL
), h AS (
  SELECT * FROM hotels WHERE city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0
)
SELECT CAST(b.booking_id AS BIGINT) AS booking_id, b.d_in AS check_in, b.d_out AS check_out,
       CAST(date_diff('day', b.d_in, b.d_out) AS INTEGER) AS stay_duration, b.price, b.currency,
       CASE b.booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' WHEN 4 THEN 'INVALID' END
         AS status_label,
       CAST(b.customer_id AS BIGINT) AS customer_id, c.name AS customer_name, c.email AS customer_email,
       c.signup_date AS customer_signup_date,
       CAST(b.hotel_id AS BIGINT) AS hotel_id, h.name AS hotel_name, h.city AS hotel_city,
       CAST(h.country_code AS INTEGER) AS hotel_country_code, CAST(h.star_rating AS INTEGER) AS hotel_star_rating
FROM b JOIN c ON b.customer_id = c.customer_id JOIN h ON b.hotel_id = h.hotel_id
