-- Hotels whose rating is the 0 sentinel.
SELECT CAST(hotel_id AS BIGINT) AS hotel_id, name, city, CAST(country_code AS INTEGER) AS country_code, CAST(star_rating AS INTEGER) AS star_rating, 'invalid_star_rating' AS error_reason FROM hotels WHERE star_rating = 0
