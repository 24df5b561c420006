-- Clean bookings whose customer or hotel has no clean row.
WITH b AS (
  SELECT booking_id, customer_id, hotel_id FROM bookings WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)
), cs AS (
  SELECT customer_id, bool_or((email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))) AS any_clean FROM customers GROUP BY customer_id
), hs AS (
  SELECT hotel_id, bool_or((city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) AS any_clean FROM hotels GROUP BY hotel_id
), x AS (
  SELECT b.booking_id, b.customer_id, b.hotel_id,
         CASE WHEN cs.customer_id IS NULL THEN 'unknown' WHEN cs.any_clean THEN 'clean' ELSE 'rejected' END AS customer_status,
         CASE WHEN hs.hotel_id IS NULL THEN 'unknown' WHEN hs.any_clean THEN 'clean' ELSE 'rejected' END AS hotel_status
  FROM b LEFT JOIN cs ON b.customer_id = cs.customer_id LEFT JOIN hs ON b.hotel_id = hs.hotel_id
)
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(hotel_id AS BIGINT) AS hotel_id, customer_status, hotel_status
FROM x WHERE customer_status <> 'clean' OR hotel_status <> 'clean'
