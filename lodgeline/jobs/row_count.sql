-- Row count of each source table.
SELECT 'hotels' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM hotels
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM customers
UNION ALL SELECT 'bookings', CAST(count(*) AS BIGINT) FROM bookings
