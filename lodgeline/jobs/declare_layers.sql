-- The layer catalog: RAW tables with the sources' columns, then the declared staging,
-- quarantine and analytics tables.
WITH raw AS (
  SELECT 'raw' AS layer, table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
         true AS nullable
  FROM information_schema.columns WHERE table_name IN ('hotels', 'customers', 'bookings')
), declared(layer, table_name, position, column_name, data_type, nullable) AS (VALUES
    ('staging', 'hotels', 1, 'hotel_id', 'bigint', true),
    ('staging', 'hotels', 2, 'name', 'string', true),
    ('staging', 'hotels', 3, 'city', 'string', false),
    ('staging', 'hotels', 4, 'country_code', 'int', true),
    ('staging', 'hotels', 5, 'star_rating', 'int', true),
    ('staging', 'customers', 1, 'customer_id', 'bigint', true),
    ('staging', 'customers', 2, 'name', 'string', true),
    ('staging', 'customers', 3, 'email', 'string', false),
    ('staging', 'customers', 4, 'signup_date', 'date', true),
    ('staging', 'bookings', 1, 'booking_id', 'bigint', true),
    ('staging', 'bookings', 2, 'customer_id', 'bigint', true),
    ('staging', 'bookings', 3, 'hotel_id', 'bigint', true),
    ('staging', 'bookings', 4, 'check_in', 'date', true),
    ('staging', 'bookings', 5, 'check_out', 'date', true),
    ('staging', 'bookings', 6, 'price', 'double', false),
    ('staging', 'bookings', 7, 'currency', 'string', true),
    ('staging', 'bookings', 8, 'status_label', 'string', true),
    ('staging', 'bookings', 9, 'stay_duration', 'int', true),
    ('quarantine', 'hotels_errors', 1, 'hotel_id', 'bigint', true),
    ('quarantine', 'hotels_errors', 2, 'name', 'string', true),
    ('quarantine', 'hotels_errors', 3, 'city', 'string', true),
    ('quarantine', 'hotels_errors', 4, 'country_code', 'int', true),
    ('quarantine', 'hotels_errors', 5, 'star_rating', 'int', true),
    ('quarantine', 'hotels_errors', 6, 'error_reason', 'string', true),
    ('quarantine', 'hotels_errors', 7, 'error_timestamp', 'timestamp', true),
    ('quarantine', 'customers_errors', 1, 'customer_id', 'bigint', true),
    ('quarantine', 'customers_errors', 2, 'name', 'string', true),
    ('quarantine', 'customers_errors', 3, 'email', 'string', true),
    ('quarantine', 'customers_errors', 4, 'signup_date', 'string', true),
    ('quarantine', 'customers_errors', 5, 'error_reason', 'string', true),
    ('quarantine', 'customers_errors', 6, 'error_timestamp', 'timestamp', true),
    ('quarantine', 'bookings_errors', 1, 'booking_id', 'bigint', true),
    ('quarantine', 'bookings_errors', 2, 'customer_id', 'bigint', true),
    ('quarantine', 'bookings_errors', 3, 'hotel_id', 'bigint', true),
    ('quarantine', 'bookings_errors', 4, 'check_in', 'string', true),
    ('quarantine', 'bookings_errors', 5, 'check_out', 'string', true),
    ('quarantine', 'bookings_errors', 6, 'price', 'double', true),
    ('quarantine', 'bookings_errors', 7, 'currency', 'string', true),
    ('quarantine', 'bookings_errors', 8, 'booking_status', 'int', true),
    ('quarantine', 'bookings_errors', 9, 'status_label', 'string', true),
    ('quarantine', 'bookings_errors', 10, 'error_reason', 'string', true),
    ('quarantine', 'bookings_errors', 11, 'error_timestamp', 'timestamp', true),
    ('analytics', 'bookings_enriched', 1, 'booking_id', 'bigint', true),
    ('analytics', 'bookings_enriched', 2, 'check_in', 'date', true),
    ('analytics', 'bookings_enriched', 3, 'check_out', 'date', true),
    ('analytics', 'bookings_enriched', 4, 'stay_duration', 'int', true),
    ('analytics', 'bookings_enriched', 5, 'price', 'double', true),
    ('analytics', 'bookings_enriched', 6, 'currency', 'string', true),
    ('analytics', 'bookings_enriched', 7, 'status_label', 'string', true),
    ('analytics', 'bookings_enriched', 8, 'customer_id', 'bigint', true),
    ('analytics', 'bookings_enriched', 9, 'customer_name', 'string', true),
    ('analytics', 'bookings_enriched', 10, 'customer_email', 'string', true),
    ('analytics', 'bookings_enriched', 11, 'customer_signup_date', 'date', true),
    ('analytics', 'bookings_enriched', 12, 'hotel_id', 'bigint', true),
    ('analytics', 'bookings_enriched', 13, 'hotel_name', 'string', true),
    ('analytics', 'bookings_enriched', 14, 'hotel_city', 'string', true),
    ('analytics', 'bookings_enriched', 15, 'hotel_country_code', 'int', true),
    ('analytics', 'bookings_enriched', 16, 'hotel_star_rating', 'int', true)
)
SELECT * FROM raw
UNION ALL
SELECT layer, table_name, CAST(position AS INTEGER), column_name, data_type, nullable FROM declared
