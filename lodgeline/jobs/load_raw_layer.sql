-- First load of the raw layer: every source row, so loaded equals total.
SELECT 'hotels' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(*) AS BIGINT) AS rows_total FROM hotels
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM customers
UNION ALL SELECT 'bookings', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM bookings
