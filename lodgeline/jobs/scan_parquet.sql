-- Every row of the bookings source.
SELECT CAST(booking_id AS BIGINT) AS booking_id, CAST(customer_id AS BIGINT) AS customer_id, CAST(hotel_id AS BIGINT) AS hotel_id, check_in, check_out, price, currency, CAST(booking_status AS INTEGER) AS booking_status FROM bookings
