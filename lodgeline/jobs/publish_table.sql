-- Clean customers, published twice to one place, held once.
SELECT CAST(customer_id AS BIGINT) AS customer_id, name, email, CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) AS signup_date FROM customers WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))
