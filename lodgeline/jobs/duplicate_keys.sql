-- Key values held by two or more rows, with their number of distinct whole-row versions.
WITH v AS (
  SELECT 'hotels' AS t, hotel_id AS k, count(*) AS n FROM hotels GROUP BY hotel_id, name, city, country_code, star_rating
  UNION ALL
  SELECT 'customers', customer_id, count(*) FROM customers GROUP BY customer_id, name, email, signup_date
  UNION ALL
  SELECT 'bookings', booking_id, count(*) FROM bookings
  GROUP BY booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status
)
SELECT t AS table_name, CAST(k AS BIGINT) AS source_key, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY t, k HAVING sum(n) >= 2
