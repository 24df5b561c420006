"""Scalar functions against plain Python on generated strings."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeline.functions import date_offset_format, map_values, parse_date, safe_ratio, stay_days

DATES = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d"))
NOISE = st.text(alphabet="0123456789 -/.a١", min_size=0, max_size=10).filter(
    lambda s: not re.fullmatch(r"0000[0-9]{4}", s))
DIGITS = st.from_regex(r"[1-9][0-9]{7}", fullmatch=True)


def python_parse(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s, flags=re.ASCII):
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(DATES, NOISE, DIGITS, st.none()), min_size=50, max_size=300))
def test_parse_date_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date("s").alias("d")).collect()}
    assert got == {i: python_parse(v) for i, v in enumerate(values)}


def test_stay_offset_ratio_and_labels(spark):
    df = spark.createDataFrame([("20240228", "20240301", 3, 0, 2), ("20240105", "20240101", None, 5, 0),
                                ("bad", "20240101", 9, 4, 4)], "a string, b string, code int, n long, d long")
    rows = df.select(stay_days(parse_date("a"), parse_date("b")).alias("stay"),
                     date_offset_format(parse_date("a"), 1).alias("next"),
                     map_values("code", {1: "ONE", 3: "THREE"}).alias("label"),
                     safe_ratio("n", "d").alias("r")).collect()
    assert [tuple(r) for r in rows] == [(2, "20240229", "THREE", 0.0), (-4, "20240106", None, 0.0),
                                        (None, None, None, 1.0)]
