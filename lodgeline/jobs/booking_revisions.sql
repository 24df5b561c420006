-- Bookings with more than one version across the source and the landed files, and what changed.
WITH r AS (
  SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status FROM bookings
  UNION ALL
  SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status FROM booking_landings
), v AS (
  SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status, count(*) AS n
  FROM r GROUP BY ALL
), k AS (
  SELECT booking_id, sum(n) AS n_rows, count(*) AS n_versions,
         count(DISTINCT customer_id) AS d1, count(customer_id) AS c1,
         count(DISTINCT hotel_id) AS d2, count(hotel_id) AS c2,
         count(DISTINCT check_in) AS d3, count(check_in) AS c3,
         count(DISTINCT check_out) AS d4, count(check_out) AS c4,
         count(DISTINCT price) AS d5, count(price) AS c5,
         count(DISTINCT currency) AS d6, count(currency) AS c6,
         count(DISTINCT booking_status) AS d7, count(booking_status) AS c7
  FROM v GROUP BY booking_id
)
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_versions AS BIGINT) AS n_versions,
       list_filter([
         CASE WHEN d1 > 1 OR (c1 > 0 AND c1 < n_versions) THEN 'customer_id' END,
         CASE WHEN d2 > 1 OR (c2 > 0 AND c2 < n_versions) THEN 'hotel_id' END,
         CASE WHEN d3 > 1 OR (c3 > 0 AND c3 < n_versions) THEN 'check_in' END,
         CASE WHEN d4 > 1 OR (c4 > 0 AND c4 < n_versions) THEN 'check_out' END,
         CASE WHEN d5 > 1 OR (c5 > 0 AND c5 < n_versions) THEN 'price' END,
         CASE WHEN d6 > 1 OR (c6 > 0 AND c6 < n_versions) THEN 'currency' END,
         CASE WHEN d7 > 1 OR (c7 > 0 AND c7 < n_versions) THEN 'booking_status' END], lambda x: x IS NOT NULL)
         AS changed_columns
FROM k WHERE n_versions > 1
