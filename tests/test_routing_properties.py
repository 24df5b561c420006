"""Routing of generated rows against a plain-Python statement of the rules, under any partitioning."""

import datetime as dt
import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeline.plans.cleaning import clean_frame, error_frame, unrouted_frame
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS

# Generated values only; they stand for no real hotel, person or booking.
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "Oslo", "LIMA ", "x@example.com", "20240229", "20230230",
                                             "2023071", "n/a", " 20200101", "20200101"]))
RATING = st.one_of(st.none(), st.sampled_from([0, 1, 3, 5, 7]))
STATUS = st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 4, 9]))
PRICE = st.one_of(st.none(), st.sampled_from([0.0, -5.0, 100.0, math.nan, 9999999.99]))


def valid_date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return False
    try:
        dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        return True
    except ValueError:
        return False


def expected_hotels(rows):
    clean, errors, lost = [], [], []
    for r in rows:
        city, rating = r[2], r[4]
        reasons = (["null_city"] if city is None else []) + (["invalid_star_rating"] if rating == 0 else [])
        if city is not None and rating is not None and rating != 0:
            clean.append(r[0])
        elif reasons:
            errors += [(r[0], x) for x in reasons]
        else:
            lost.append(r[0])
    return clean, errors, lost


def expected_customers(rows):
    clean, errors, lost = [], [], []
    for r in rows:
        email, s = r[2], r[3]
        reasons = (["null_email"] if email is None else []) + (
            ["invalid_date_format"] if s is not None and not valid_date(s) else [])
        if email is not None and valid_date(s):
            clean.append(r[0])
        elif reasons:
            errors += [(r[0], x) for x in reasons]
        else:
            lost.append(r[0])
    return clean, errors, lost


def expected_bookings(rows):
    clean, errors, lost = [], [], []
    for r in rows:
        price, status = r[5], r[7]
        if status is None:
            lost.append(r[0])
        elif status == 4:
            errors.append((r[0], "invalid_status"))
        elif price is None:
            errors.append((r[0], "null_price"))
        else:
            clean.append(r[0])
    return clean, errors, lost


def routed(spark, rows, spec, parts):
    df = spark.createDataFrame(rows, spec.raw_schema).repartition(parts)
    clean = [r[0] for r in clean_frame(df, spec).select(spec.key).collect()]
    errors = [(r[0], r[1]) for r in error_frame(df, spec).select(spec.key, "error_reason").collect()]
    lost = [r[0] for r in unrouted_frame(df, spec).select("source_key").collect()]
    return Counter(clean), Counter(errors), Counter(lost)


def as_counters(t):
    return tuple(Counter(x) for x in t)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), TEXT, TEXT, st.integers(1, 999), RATING), min_size=1, max_size=80),
       st.integers(1, 5))
def test_hotels(spark, rows, parts):
    assert routed(spark, rows, HOTELS, parts) == as_counters(expected_hotels(rows))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), TEXT, TEXT, TEXT), min_size=1, max_size=80), st.integers(1, 5))
def test_customers(spark, rows, parts):
    assert routed(spark, rows, CUSTOMERS, parts) == as_counters(expected_customers(rows))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 5), st.integers(1, 5), TEXT, TEXT, PRICE, TEXT, STATUS),
                min_size=1, max_size=80), st.integers(1, 5))
def test_bookings(spark, rows, parts):
    assert routed(spark, rows, BOOKINGS, parts) == as_counters(expected_bookings(rows))
