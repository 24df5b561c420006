-- Hotels with a NULL city.
SELECT CAST(hotel_id AS BIGINT) AS hotel_id, name, city, CAST(country_code AS INTEGER) AS country_code, CAST(star_rating AS INTEGER) AS star_rating, 'null_city' AS error_reason FROM hotels WHERE city IS NULL
