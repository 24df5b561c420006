"""Quarantine outputs against SQL, apart from the run's rejection instant."""

import datetime as dt

import pytest

from lodgeline import jobs
from tests.compare import assert_same, duckdb_for

VALID = "coalesce(regexp_full_match({0}, '[0-9]{{8}}') AND try_strptime({0}, '%Y%m%d') IS NOT NULL, false)"

SQL = {
    "hotels_errors": """
        SELECT CAST(hotel_id AS BIGINT) hotel_id, name, city, CAST(country_code AS INTEGER) country_code,
               CAST(star_rating AS INTEGER) star_rating, 'null_city' error_reason FROM hotels WHERE city IS NULL
        UNION ALL
        SELECT CAST(hotel_id AS BIGINT), name, city, CAST(country_code AS INTEGER), CAST(star_rating AS INTEGER),
               'invalid_star_rating' FROM hotels WHERE star_rating = 0""",
    "customers_errors": f"""
        SELECT CAST(customer_id AS BIGINT) customer_id, name, email, signup_date, 'null_email' error_reason
        FROM customers WHERE email IS NULL
        UNION ALL
        SELECT CAST(customer_id AS BIGINT), name, email, signup_date, 'invalid_date_format' FROM customers
        WHERE signup_date IS NOT NULL AND NOT {VALID.format('signup_date')}""",
    "bookings_errors": """
        SELECT CAST(booking_id AS BIGINT) booking_id, CAST(customer_id AS BIGINT) customer_id,
               CAST(hotel_id AS BIGINT) hotel_id, check_in, check_out, price, currency,
               CAST(booking_status AS INTEGER) booking_status,
               CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING'
                    WHEN 4 THEN 'INVALID' END status_label,
               CASE WHEN booking_status = 4 THEN 'invalid_status' ELSE 'null_price' END error_reason
        FROM bookings WHERE booking_status = 4 OR (booking_status IS NOT NULL AND price IS NULL)""",
}


@pytest.mark.parametrize("job", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_errors(spark, data_dir, job, folder):
    source = f"{data_dir}/{folder}"
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    df = getattr(jobs, job)(spark, source)
    stamps = df.select("error_timestamp").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] >= start
    assert_same(df.drop("error_timestamp"), duckdb_for(source), SQL[job])
