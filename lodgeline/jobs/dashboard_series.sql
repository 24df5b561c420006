-- The report's three table rows unpivoted into chart series, with each table's verdict.
WITH counts AS (
  SELECT 'hotels' AS table_name, 1 AS ord, count(*) AS source_rows, count(*) FILTER (WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) AS staging_rows,
         coalesce(sum(((CASE WHEN city IS NULL THEN 1 ELSE 0 END) + (CASE WHEN star_rating = 0 THEN 1 ELSE 0 END))), 0) AS error_rows FROM hotels
  UNION ALL
  SELECT 'customers', 2, count(*), count(*) FILTER (WHERE (email IS NOT NULL AND coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false))), coalesce(sum(((CASE WHEN email IS NULL THEN 1 ELSE 0 END) + (CASE WHEN signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{8}') AND try_strptime(signup_date, '%Y%m%d') IS NOT NULL, false) THEN 1 ELSE 0 END))), 0) FROM customers
  UNION ALL
  SELECT 'bookings', 3, count(*), count(*) FILTER (WHERE (booking_status IS NOT NULL AND booking_status <> 4 AND price IS NOT NULL)), coalesce(sum((CASE WHEN booking_status = 4 THEN 1 WHEN booking_status IS NOT NULL AND price IS NULL THEN 1 ELSE 0 END)), 0) FROM bookings
), report AS (
SELECT table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(staging_rows AS BIGINT) AS staging_rows,
       CAST(error_rows AS BIGINT) AS error_rows, CAST(source_rows - staging_rows - error_rows AS BIGINT) AS unaccounted,
       CASE WHEN source_rows = 0 THEN 0.0 ELSE CAST(staging_rows AS DOUBLE) / source_rows END AS row_ratio,
       CASE WHEN source_rows = 0 THEN 0.0 ELSE CAST(error_rows AS DOUBLE) / source_rows END AS error_rate,
       CAST(0.9 AS DOUBLE) AS min_ratio, CAST(0.1 AS DOUBLE) AS max_error_rate,
       CASE WHEN source_rows > 0 AND CAST(staging_rows AS DOUBLE) / source_rows >= 0.9
                 AND CAST(error_rows AS DOUBLE) / source_rows <= 0.1 THEN 'PASSED' ELSE 'FAILED' END AS slo
FROM counts
)
SELECT table_name, 'source' AS series, source_rows AS n_rows, slo FROM report
UNION ALL SELECT table_name, 'staging', staging_rows, slo FROM report
UNION ALL SELECT table_name, 'errors', error_rows, slo FROM report
