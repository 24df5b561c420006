-- Bookings with a confirmed row, one version each or else disputed, grouped three times.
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
), v AS (
  SELECT DISTINCT booking_id, status, hotel_id, check_in, price, upper(trim(currency, ' ')) AS currency FROM e
), b AS (
  SELECT booking_id, count(*) = 1 AND NOT bool_or(CAST(price AS VARCHAR) = 'nan') AS agreed FROM v GROUP BY booking_id HAVING bool_or(status = 'CONFIRMED')
), g AS (
  SELECT v.*, b.agreed, CAST(date_trunc('month', check_in) AS DATE) AS month FROM v JOIN b USING (booking_id)
), levels AS (
  SELECT 'hotel' AS level, hotel_id, month, currency, booking_id, agreed, price FROM g
  UNION ALL SELECT 'month', NULL, month, currency, booking_id, agreed, price FROM g
  UNION ALL SELECT 'total', NULL, NULL, currency, booking_id, agreed, price FROM g
)
SELECT level, hotel_id, month, currency, count(*) FILTER (WHERE agreed) AS n_bookings,
       coalesce(sum(price) FILTER (WHERE agreed), 0) AS revenue, count(DISTINCT booking_id) FILTER (WHERE NOT agreed) AS n_disputed
FROM levels GROUP BY level, hotel_id, month, currency
