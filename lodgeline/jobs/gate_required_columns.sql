-- Required column names missing from each source, case-sensitive, in required order.
WITH req(table_name, ord, col) AS (VALUES
    ('hotels', 1, 'hotel_id'),
    ('hotels', 2, 'name'),
    ('hotels', 3, 'city'),
    ('hotels', 4, 'country_code'),
    ('hotels', 5, 'star_rating'),
    ('customers', 1, 'customer_id'),
    ('customers', 2, 'name'),
    ('customers', 3, 'email'),
    ('customers', 4, 'signup_date'),
    ('bookings', 1, 'booking_id'),
    ('bookings', 2, 'customer_id'),
    ('bookings', 3, 'hotel_id'),
    ('bookings', 4, 'check_in'),
    ('bookings', 5, 'check_out'),
    ('bookings', 6, 'price'),
    ('bookings', 7, 'currency'),
    ('bookings', 8, 'booking_status')
), present AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('hotels', 'customers', 'bookings')
), m AS (
  SELECT r.table_name, r.ord, r.col, p.column_name IS NULL AS missing
  FROM req r LEFT JOIN present p ON r.table_name = p.table_name AND r.col = p.column_name
)
SELECT table_name, coalesce(list(col ORDER BY ord) FILTER (WHERE missing), []) AS missing_columns,
       count(*) FILTER (WHERE missing) = 0 AS passed
FROM m GROUP BY table_name
