-- The 20 busiest hotels and customers with their share of all bookings.
WITH total AS (SELECT count(*) AS n FROM bookings),
h AS (SELECT hotel_id AS k, count(*) AS c FROM bookings GROUP BY hotel_id ORDER BY c DESC, k LIMIT 20),
c AS (SELECT customer_id AS k, count(*) AS c FROM bookings GROUP BY customer_id ORDER BY c DESC, k LIMIT 20)
SELECT 'hotel' AS dimension, CAST(k AS BIGINT) AS key, CAST(c AS BIGINT) AS n_bookings, CAST(c AS DOUBLE) / total.n AS share
FROM h, total
UNION ALL
SELECT 'customer', CAST(k AS BIGINT), CAST(c AS BIGINT), CAST(c AS DOUBLE) / total.n FROM c, total
