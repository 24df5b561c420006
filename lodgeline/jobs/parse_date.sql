-- Each customer's signup string and parsed date.
SELECT CAST(customer_id AS BIGINT) AS customer_id, signup_date, CASE WHEN coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(signup_date, '%Y%m%d') AS DATE) END AS signup_day FROM customers
