"""Whole-row multiset operators and exact defect planting, against brute force."""

import math
from collections import Counter

from pyspark.sql import functions as F

from lodgeline.operators import inject, multiset
from lodgeline.plans import audits

ROWS = [
    (1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (1, "A", 1.0), (2, None, float("nan")), (2, None, float("nan")),
    (3, "c", None), (3, "c", None), (4, "d", 0.5), (5, "e ", 2.0),
]
SCHEMA = "k bigint, s string, x double"


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_repeated_rows_and_duplicate_keys(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    copies = Counter(key(r) for r in ROWS)
    got = sorted((r["source_key"], r["n_copies"]) for r in multiset.repeated_rows(df, "k", "t").collect())
    assert got == sorted((k[0], n) for k, n in copies.items() if n >= 2)
    per_key = {}
    for k, n in copies.items():
        rows, versions = per_key.get(k[0], (0, 0))
        per_key[k[0]] = (rows + n, versions + 1)
    got = {r["source_key"]: (r["n_rows"], r["n_versions"]) for r in multiset.duplicate_keys(df, "k", "t").collect()}
    assert got == {k: v for k, v in per_key.items() if v[0] >= 2}


def test_multiset_difference(spark):
    left = spark.createDataFrame(ROWS, SCHEMA)
    right = spark.createDataFrame(ROWS[1:] + [ROWS[4], (9, "z", 1.0)], SCHEMA)
    got = sorted((r["source_key"], r["side"], r["n"]) for r in
                 multiset.multiset_difference(left, right, "k", "t", "missing", "extra").collect())
    assert got == [(1, "missing", 1), (2, "extra", 1), (9, "extra", 1)]
    assert multiset.multiset_difference(left, left, "k", "t").count() == 0


def _multiset(df, drop=None):
    cols = [c for c in df.columns if c != drop]
    return Counter(key(tuple(r)) for r in df.select(*cols).collect())


def test_inject_values_exact_and_stable(spark, sf001):
    b = spark.read.parquet(f"{sf001}/bookings.parquet")
    n = 250
    out = inject.inject_values(b, "price", None, n, seed=7)
    assert out.count() == b.count()
    assert _multiset(out, "price") == _multiset(b, "price")
    nulls_before = b.filter(F.col("price").isNull()).count()
    nulls_after = out.filter(F.col("price").isNull()).count()
    assert nulls_before <= nulls_after <= nulls_before + n
    changed = _multiset(b) - _multiset(out)
    assert sum(changed.values()) <= n
    again = inject.inject_values(b.repartition(7), "price", None, n, seed=7)
    assert _multiset(again) == _multiset(out)


def test_inject_values_on_copies_of_one_row(spark):
    df = spark.createDataFrame([(1, "x")] * 40 + [(2, "y")], "k bigint, s string")
    out = inject.inject_values(df, "s", None, 25, seed=1)
    assert out.filter(F.col("s").isNull()).count() == 25 and out.count() == 41
    assert inject.inject_values(df, "s", None, 100, seed=1).filter(F.col("s").isNull()).count() == 41


def test_inject_malformed_cycles_values(spark, sf001):
    c = spark.read.parquet(f"{sf001}/customers.parquet")
    # Made-up markers that the source never holds, so every planted value is visible.
    bad = ["#bad-1#", "#bad-2#", "#bad-3#"]
    out = inject.inject_malformed(c, "signup_date", bad, 100, seed=3)
    counts = Counter(r[0] for r in out.filter(F.col("signup_date").isin(bad)).select("signup_date").collect())
    assert counts == Counter({"#bad-1#": 34, "#bad-2#": 33, "#bad-3#": 33})
    assert _multiset(out, "signup_date") == _multiset(c, "signup_date")
    again = inject.inject_malformed(c.repartition(5), "signup_date", bad, 100, seed=3)
    assert _multiset(again) == _multiset(out)


def test_only_parts_that_differ_are_compared(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/bookings.parquet")
    assert [df.count() for df in multiset.differing_parts(rows, rows.repartition(3))] == [0, 0]
    odd = rows.limit(1).withColumn("currency", F.lit(None).cast("string"))
    left, right = multiset.differing_parts(rows, rows.union(odd).union(odd))
    assert right.count() <= rows.count() / 100
    found = multiset.multiset_difference(left, right, "booking_id", "bookings").collect()
    assert [(r.source_key, r.side, r.n) for r in found] == [(odd.first().booking_id, "extra_in_right", 2)]


def test_distinct_estimate_within_five_percent(spark, sf001):
    frames = {t: (spark.read.parquet(f"{sf001}/{t}.parquet"), k) for t, k in
              (("hotels", "hotel_id"), ("customers", "customer_id"), ("bookings", "booking_id"))}
    for r in audits.distinct_key_estimate(frames).collect():
        df, k = frames[r["table_name"]]
        exact = df.select(k).distinct().count()
        assert abs(r["approx_distinct_keys"] - exact) <= 0.05 * exact
        assert r["n_rows"] == df.count()


def test_planting_paths_for_large_counts(spark, sf0001, monkeypatch):
    """Small limits force the histogram search and multi-partition ranking paths."""
    monkeypatch.setattr(inject, "TOP_K_LIMIT", 50)
    monkeypatch.setattr(inject, "RANK_ROWS_PER_PARTITION", 40)
    b = spark.read.parquet(f"{sf0001}/bookings.parquet")
    hashed = b.withColumn("_h", inject.row_hash(b, 5, "x"))
    values = sorted(r["_h"] for r in hashed.select("_h").collect())
    for n in (1, 77, 300, len(values) + 10):
        assert inject.nth_smallest(hashed, n) == values[min(n, len(values)) - 1]
    bad = ["#a#", "#b#", "#c#", "#d#"]
    out = inject.inject_malformed(b, "check_in", bad, 301, seed=9)
    counts = Counter(r[0] for r in out.filter(F.col("check_in").isin(bad)).select("check_in").collect())
    assert counts == Counter({"#a#": 76, "#b#": 75, "#c#": 75, "#d#": 75})
    assert _multiset(out, "check_in") == _multiset(b, "check_in")


def test_ranking_spreads_a_large_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(inject, "RANK_ROWS_PER_PARTITION", 100)
    df = spark.createDataFrame([(1, "same")] * 600 + [(i, "other") for i in range(2, 50)], "k bigint, s string")
    ranked = inject.ranked(df, ["k", "s"], df.count(), spark)
    ranks = sorted(r["_rank"] for r in ranked.collect())
    assert ranks == list(range(df.count()))
    out = inject.inject_malformed(df, "s", ["#x#", "#y#"], 500, seed=4)
    assert out.filter(F.col("s").isin("#x#", "#y#")).count() == 500 and out.count() == df.count()
