-- Hotels with a city and a known, non-zero star rating, unchanged.
SELECT CAST(hotel_id AS BIGINT) AS hotel_id, name, city, CAST(country_code AS INTEGER) AS country_code,
       CAST(star_rating AS INTEGER) AS star_rating
FROM hotels
WHERE city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0
