-- Customers with a non-NULL signup date that is not an exact date.
SELECT CAST(customer_id AS BIGINT) AS customer_id, name, email, signup_date, 'invalid_date_format' AS error_reason FROM customers WHERE signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false)
