-- Distinct keys per table that reach staging, quarantine, both or neither.
WITH r AS (
  SELECT 'hotels' AS t, hotel_id AS k, (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0) AS c, (city IS NULL OR coalesce(star_rating = 0, false)) AS r FROM hotels
  UNION ALL
  SELECT 'customers', customer_id, (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)),
         (email IS NULL OR (signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))) FROM customers
  UNION ALL
  SELECT 'bookings', booking_id, (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL),
         (coalesce(booking_status = 4, false) OR (booking_status IS NOT NULL AND price IS NULL)) FROM bookings
), keys AS (
  SELECT t, k, bool_or(c) AS c, bool_or(r) AS r FROM r GROUP BY t, k
)
SELECT t AS table_name, CAST(count(*) AS BIGINT) AS source_keys,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS clean_keys,
       CAST(count(*) FILTER (WHERE r) AS BIGINT) AS rejected_keys,
       CAST(count(*) FILTER (WHERE c AND r) AS BIGINT) AS both_keys,
       CAST(count(*) FILTER (WHERE NOT c AND NOT r) AS BIGINT) AS lost_keys
FROM keys GROUP BY t
