-- Clean bookings whose stay length is unknown or not positive.
WITH b AS (
  SELECT booking_id, check_in, check_out,
         date_diff('day', CASE WHEN coalesce(regexp_full_match(check_in, '[0-9]{8}') AND try_strptime(check_in, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(check_in, '%Y%m%d') AS DATE) END, CASE WHEN coalesce(regexp_full_match(check_out, '[0-9]{8}') AND try_strptime(check_out, '%Y%m%d') IS NOT NULL, false) THEN CAST(try_strptime(check_out, '%Y%m%d') AS DATE) END) AS d
  FROM bookings WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)
)
SELECT CAST(booking_id AS BIGINT) AS booking_id, check_in AS check_in_raw, check_out AS check_out_raw,
       CAST(d AS INTEGER) AS stay_duration, CASE WHEN d IS NULL THEN 'unparsed' ELSE 'not_positive' END AS problem
FROM b WHERE d IS NULL OR d <= 0
