-- Clean bookings joined to clean hotels.
SELECT CAST(b.booking_id AS BIGINT) AS booking_id, CAST(h.hotel_id AS BIGINT) AS hotel_id, h.name AS hotel_name, h.city AS hotel_city,
       CAST(h.country_code AS INTEGER) AS hotel_country_code, CAST(h.star_rating AS INTEGER) AS hotel_star_rating
FROM bookings b JOIN (SELECT * FROM hotels WHERE (city IS NOT NULL AND star_rating IS NOT NULL AND star_rating <> 0)) h ON b.hotel_id = h.hotel_id
WHERE (b.booking_status IS NOT NULL AND b.booking_status <> 4 AND b.price IS NOT NULL)
