-- Clean bookings joined to clean customers.
SELECT CAST(b.booking_id AS BIGINT) AS booking_id, c.customer_id, c.customer_name, c.customer_email, c.customer_signup_date
FROM bookings b JOIN (SELECT CAST(customer_id AS BIGINT) AS customer_id, name AS customer_name, email AS customer_email, CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS customer_signup_date FROM customers WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))) c ON b.customer_id = c.customer_id WHERE (b.booking_status IS NOT NULL AND b.booking_status <> 4 AND b.price IS NOT NULL)
