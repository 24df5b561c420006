-- Landing files whose multiset of booking rows equals an earlier file's, with the delay.
WITH r AS (
  SELECT file_name, landed_at,
         concat_ws('|', coalesce(CAST(booking_id AS VARCHAR), '~'), coalesce(CAST(customer_id AS VARCHAR), '~'),
                   coalesce(CAST(hotel_id AS VARCHAR), '~'), coalesce('s' || check_in, '~'),
                   coalesce('s' || check_out, '~'), coalesce(CAST(price AS VARCHAR), '~'),
                   coalesce('s' || currency, '~'), coalesce(CAST(booking_status AS VARCHAR), '~')) AS s
  FROM booking_landings
), f AS (
  SELECT file_name, min(landed_at) AS t, count(*) AS n, md5(string_agg(s, chr(10) ORDER BY s)) AS content
  FROM r GROUP BY file_name
), g AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY t, file_name) AS orig,
            first_value(t) OVER (PARTITION BY content ORDER BY t, file_name) AS orig_t
  FROM f
)
SELECT file_name, orig AS copy_of, CAST(n AS BIGINT) AS n_rows,
       CAST(floor((epoch_us(t) - epoch_us(orig_t)) / 1000000) AS BIGINT) AS delay_seconds
FROM g WHERE file_name <> orig
