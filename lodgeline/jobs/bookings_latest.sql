-- Each booking's rows at its latest arrival, where a file counts at its earliest.
WITH f AS (SELECT file_name, min(landed_at) AS landed_at FROM booking_landings GROUP BY file_name),
r AS (
  SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status, timezone('UTC', landed_at) AS landed_at FROM booking_landings SEMI JOIN f USING (file_name, landed_at)
  UNION SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status, NULL FROM bookings
), m AS (SELECT booking_id, max(landed_at) AS latest FROM r GROUP BY booking_id)
SELECT r.*, count(*) OVER (PARTITION BY r.booking_id) AS n_versions
FROM r JOIN m ON m.booking_id = r.booking_id AND r.landed_at IS NOT DISTINCT FROM m.latest
