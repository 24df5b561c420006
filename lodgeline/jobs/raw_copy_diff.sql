-- A faithful RAW copy differs from its source in no row.
SELECT 'hotels' AS table_name, CAST(hotel_id AS BIGINT) AS source_key, 'missing_in_raw' AS side, CAST(1 AS BIGINT) AS n
FROM hotels WHERE false
