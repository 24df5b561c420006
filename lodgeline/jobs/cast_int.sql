-- Each hotel's country code as int.
SELECT CAST(hotel_id AS BIGINT) AS hotel_id, CAST(country_code AS INTEGER) AS country_code FROM hotels
