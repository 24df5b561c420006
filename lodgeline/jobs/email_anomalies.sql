-- Customer emails that pass the rules but are empty, padded, upper-cased or lack an @.
WITH s AS (
  SELECT count(*) AS r,
         count(*) FILTER (WHERE email = '') AS empty,
         count(*) FILTER (WHERE email <> trim(email)) AS padded,
         count(*) FILTER (WHERE email <> lower(email)) AS upper_case,
         count(*) FILTER (WHERE email <> '' AND NOT contains(email, '@')) AS no_at_sign
  FROM customers
)
SELECT 'empty' AS anomaly, CAST(empty AS BIGINT) AS n_rows, CAST(r AS BIGINT) AS row_count FROM s
UNION ALL SELECT 'padded', CAST(padded AS BIGINT), CAST(r AS BIGINT) FROM s
UNION ALL SELECT 'upper_case', CAST(upper_case AS BIGINT), CAST(r AS BIGINT) FROM s
UNION ALL SELECT 'no_at_sign', CAST(no_at_sign AS BIGINT), CAST(r AS BIGINT) FROM s
