-- Hotels and customers rows rejected for two reasons at once.
SELECT 'hotels' AS table_name, CAST(hotel_id AS BIGINT) AS source_key, ['invalid_star_rating', 'null_city'] AS reasons
FROM hotels WHERE city IS NULL AND star_rating = 0
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), ['invalid_date_format', 'null_email']
FROM customers WHERE email IS NULL AND signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)
