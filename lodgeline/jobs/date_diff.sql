-- Each booking's signed stay in days.
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(date_diff('day', CASE WHEN coalesce(regexp_full_match(check_in, '[0-9]{8}') AND try_strptime(check_in, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END, CASE WHEN coalesce(regexp_full_match(check_out, '[0-9]{8}') AND try_strptime(check_out, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END) AS INTEGER) AS stay_duration FROM bookings
