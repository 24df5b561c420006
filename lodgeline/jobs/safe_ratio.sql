-- Clean share of each source table.
SELECT 'hotels' AS table_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) AS DOUBLE) / count(*) END AS clean_ratio FROM hotels
UNION ALL SELECT 'customers', CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))) AS DOUBLE) / count(*) END FROM customers
UNION ALL SELECT 'bookings', CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)) AS DOUBLE) / count(*) END FROM bookings
