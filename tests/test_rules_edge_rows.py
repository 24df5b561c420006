"""Edge rows of the three rule sets under three-valued logic, built by hand.

All rows, names and addresses here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from lodgeline.plans.cleaning import clean_frame, error_frame, unrouted_frame
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS

HOTEL_ROWS = [
    (1, "Fjord Inn", "Oslo", 578, 4),
    (2, "No City", None, 1, 3),
    (3, "Zero Star", "Lima", 604, 0),
    (4, "Both", None, 1, 0),
    (5, "Unrated", "Pune", 356, None),
    (6, "Nothing", None, 1, None),
    (7, "  Padded  ", "", 1, 7),
]
CUSTOMER_ROWS = [
    (1, "A", "a@example.com", "20240229"),
    (2, "B", None, "20200101"),
    (3, "C", "c@example.com", "20230230"),
    (4, "D", None, "not-a-date"),
    (5, "E", "e@example.com", None),
    (6, "F", "", "20200101"),
    (7, "G", "g@example.com", "2023071"),
    (8, "H", "h@example.com", ""),
    (9, "I", None, None),
    (10, "J", "J@EXAMPLE.COM ", " 20200101"),
]
BOOKING_ROWS = [
    (1, 1, 1, "20240228", "20240301", 100.0, "USD", 1),
    (2, 1, 1, "20230101", "20230105", 100.0, "USD", 4),
    (3, 1, 1, "20230101", "20230105", None, "USD", 2),
    (4, 1, 1, "20230101", "20230105", None, "USD", 4),
    (5, 1, 1, "20230101", "20230105", 100.0, "USD", None),
    (6, 1, 1, "20230101", "20230105", None, "USD", None),
    (7, 1, 1, "20230101", "20230105", 100.0, "USD", 9),
    (8, 1, 1, "not-a-date", "20230105", 100.0, "USD", 3),
    (9, 6, 7, "20230105", "20230101", -5.0, "eur", 2),
    (10, 2, 1, "20230101", "20230105", 100.0, "USD", 1),
    (11, 1, 3, "20230101", "20230105", 100.0, "USD", 1),
    (12, 1, 1, "20230101", "20230105", float("nan"), " GBP", 3),
]


def frames(spark):
    return (spark.createDataFrame(HOTEL_ROWS, HOTELS.raw_schema),
            spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.raw_schema),
            spark.createDataFrame(BOOKING_ROWS, BOOKINGS.raw_schema))


def outcome(raw, spec):
    clean = {r[0] for r in clean_frame(raw, spec).select(spec.key).collect()}
    errors = {}
    for r in error_frame(raw, spec).select(spec.key, "error_reason").collect():
        errors.setdefault(r[0], []).append(r[1])
    unrouted = {r["source_key"] for r in unrouted_frame(raw, spec).collect()}
    return clean, errors, unrouted


def test_hotels(spark):
    hotels, _, _ = frames(spark)
    clean, errors, unrouted = outcome(hotels, HOTELS)
    assert clean == {1, 7}
    assert errors == {2: ["null_city"], 3: ["invalid_star_rating"], 4: ["null_city", "invalid_star_rating"],
                      6: ["null_city"]}
    assert unrouted == {5}


def test_customers(spark):
    _, customers, _ = frames(spark)
    clean, errors, unrouted = outcome(customers, CUSTOMERS)
    assert clean == {1, 6}
    assert errors == {2: ["null_email"], 3: ["invalid_date_format"], 4: ["null_email", "invalid_date_format"],
                      7: ["invalid_date_format"], 8: ["invalid_date_format"], 9: ["null_email"],
                      10: ["invalid_date_format"]}
    assert unrouted == {5}
    row = clean_frame(customers, CUSTOMERS).filter("customer_id = 1").first()
    assert row["signup_date"] == dt.date(2024, 2, 29)


def test_bookings(spark):
    _, _, bookings = frames(spark)
    clean, errors, unrouted = outcome(bookings, BOOKINGS)
    assert clean == {1, 7, 8, 9, 10, 11, 12}
    assert errors == {2: ["invalid_status"], 3: ["null_price"], 4: ["invalid_status"]}
    assert unrouted == {5, 6}
    rows = {r["booking_id"]: r for r in clean_frame(bookings, BOOKINGS).collect()}
    assert rows[1]["stay_duration"] == 2 and rows[1]["status_label"] == "CONFIRMED"
    assert rows[7]["status_label"] is None
    assert rows[8]["check_in"] is None and rows[8]["stay_duration"] is None
    assert rows[9]["stay_duration"] == -4 and rows[9]["currency"] == "eur"
    labels = {r["booking_id"]: r["status_label"] for r in error_frame(bookings, BOOKINGS).collect()}
    assert labels == {2: "INVALID", 3: "CANCELLED", 4: "INVALID"}


def test_error_rows_keep_raw_values_and_share_one_instant(spark):
    _, customers, _ = frames(spark)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    errs = error_frame(customers, CUSTOMERS).collect()
    assert {r["signup_date"] for r in errs if r["customer_id"] == 4} == {"not-a-date"}
    stamps = {r["error_timestamp"] for r in errs}
    assert len(stamps) == 1 and next(iter(stamps)) >= start - dt.timedelta(seconds=1)


def test_enriched_drops_rejected_dimensions_and_multiplies_duplicates(spark):
    hotels, customers, bookings = frames(spark)
    c, h, b = (clean_frame(customers, CUSTOMERS), clean_frame(hotels, HOTELS), clean_frame(bookings, BOOKINGS))
    enriched = enrich_bookings(b, c, h)
    assert sorted(r[0] for r in enriched.select("booking_id").collect()) == [1, 7, 8, 9, 12]
    doubled = h.unionByName(h.filter(F.col("hotel_id") == 1))
    assert enrich_bookings(b, c, doubled).count() == 9
