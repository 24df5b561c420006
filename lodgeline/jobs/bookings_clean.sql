-- Bookings with a known status other than 4 and a price; typed, labelled, with stay length.
WITH b AS (
  SELECT *,
         CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END AS d_in,
         CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END AS d_out
  FROM bookings
  WHERE booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL
)
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(hotel_id AS BIGINT) AS hotel_id, d_in AS check_in, d_out AS check_out, price, currency,
       CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' WHEN 4 THEN 'INVALID' END
         AS status_label,
       CAST(date_diff('day', d_in, d_out) AS INTEGER) AS stay_duration
FROM b
