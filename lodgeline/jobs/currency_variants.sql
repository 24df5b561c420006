-- Raw currency spellings with their canonical form and row counts.
SELECT currency AS raw_value, upper(trim(currency)) AS canonical,
       coalesce(currency = upper(trim(currency)), false) AS is_canonical, CAST(count(*) AS BIGINT) AS n_rows
FROM bookings GROUP BY currency
