-- Per landing file: folder day, first arrival, delay in hours, late and re-upload flags.
WITH f AS (
  SELECT file_name, timezone('UTC', min(landed_at)) AS landed_at, count(*) AS n_rows,
         try_strptime(regexp_extract(file_name, 'dt=(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS day_ts
  FROM booking_landings GROUP BY file_name
)
SELECT file_name, CAST(day_ts AS DATE) AS folder_day, landed_at, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(epoch_us(landed_at) - epoch_us(day_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS delay_hours,
       coalesce(CAST(epoch_us(landed_at) - epoch_us(day_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) > 48.0, false) AS late,
       starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'upload-') AS re_upload
FROM f
