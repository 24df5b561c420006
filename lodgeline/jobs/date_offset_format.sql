-- Each booking's check-in moved on one day, as yyyyMMdd.
SELECT CAST(booking_id AS BIGINT) AS booking_id, check_in, strftime(CASE WHEN coalesce(regexp_full_match(check_in, '[0-9]{8}') AND try_strptime(check_in, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END + INTERVAL 1 DAY, '%Y%m%d') AS next_day FROM bookings
