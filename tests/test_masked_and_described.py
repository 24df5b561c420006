"""Masked copies of targets, and migrations of tables that are only described."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lodgeline.jobs import targets
from lodgeline.operators.gates import GateFailed
from lodgeline.plans import upkeep
from lodgeline.plans.described import migrate_star
from lodgeline.plans.masking import mask_target, masked_id, masked_text
from lodgeline.sources.files import path_exists, source_path
from lodgeline.sources.versions import Target
from lodgeline.tables import TABLE_ORDER

PERSONAL = ("customer_id", "customer_name", "customer_email")


def test_masked_copy_keeps_counts_and_joins(spark, sf0001, scratch):
    target, copy = Target(f"{scratch}/a"), Target(f"{scratch}/b")
    upkeep.migrate_into(spark, {t: source_path(sf0001, t) for t in TABLE_ORDER}, target, min_rows={t: 1 for t in TABLE_ORDER})
    version = target.current(spark)
    masked = mask_target(spark, version, copy, b"made-up secret")
    assert target.current(spark) == version
    before, after = (v.read(spark, *upkeep.ANALYTICS) for v in (version, masked))
    others = [c for c in before.columns if c not in PERSONAL]
    assert after.select(others).exceptAll(before.select(others)).count() == 0 and after.count() == before.count()
    for column in PERSONAL:
        one, two = (Counter(r[0] for r in df.select(column).collect()) for df in (before, after))
        assert sorted(one.values()) == sorted(two.values()) and (set(one) & set(two)) <= {None, ""}
    again = mask_target(spark, version, copy, b"made-up secret")
    other = mask_target(spark, version, copy, b"another one")
    ids = [{r[0] for r in v.read(spark, "raw", "customers").select("customer_id").collect()} for v in (masked, again, other)]
    assert ids[0] == ids[1] and not ids[0] & ids[2]
    joined = masked.read(spark, "staging", "bookings").join(masked.read(spark, "staging", "customers"), "customer_id").count()
    assert joined == version.read(spark, "staging", "bookings").join(version.read(spark, "staging", "customers"), "customer_id").count()
    report = [sorted(map(tuple, upkeep.report_now(spark, v).collect()), key=str) for v in (version, masked)]
    assert report[0] == report[1]


def test_pseudonyms_of_odd_values(spark):
    rows = spark.createDataFrame([(i, v) for i, v in zip([0, -1, 1, 2**63 - 1, -2**63, None], ["", None, "Ann", "ann", " Ann", "Ann"])], "id long, name string")
    found = rows.select(masked_id(b"k", F.col("id")).alias("id"), masked_text(b"k", "name", F.col("name")).alias("name"),
                        masked_text(b"k", "email", F.col("name")).alias("email")).collect()
    assert len({r.id for r in found}) == 6 and found[5].id is None
    assert [r.name for r in found[:2]] == ["", None] and found[2].name == found[5].name and len({r.name for r in found}) == 5
    assert not {r.name for r in found[2:]} & {r.email for r in found[2:]}


def test_described_tables_pass_gates_and_layers(spark, sf0001, scratch):
    sources = {t: source_path(sf0001, t) for t in targets.ORDER_LINES.tables}
    star = targets.ORDER_LINES
    joined = migrate_star(spark, star, sources, f"{scratch}/star")
    assert joined.columns == list(star.columns) and joined.count() > 0
    orders = spark.read.parquet(sources["orders"])
    rejected = spark.read.parquet(f"{scratch}/star/quarantine/orders")
    assert rejected.count() == orders.filter("o_orderpriority = '4-NOT SPECIFIED'").count()
    assert rejected.columns == [*orders.columns, "error_reason", "error_timestamp"]
    report = {r.table_name: (r.source_rows, r.error_rows) for r in spark.read.parquet(f"{scratch}/star/meta/report").collect()}
    assert report["orders"] == (orders.count(), rejected.count()) and set(report) == {"lineitem", "orders", "part"}
    assert spark.read.parquet(f"{scratch}/star/meta/gate_log").count() == 12
    for fact in (replace(star.fact, min_rows=10**9), replace(star.fact, required=("l_none",))):
        with pytest.raises(GateFailed):
            migrate_star(spark, replace(star, fact=fact), sources, f"{scratch}/failed")
    assert not path_exists(spark, f"{scratch}/failed/staging")
