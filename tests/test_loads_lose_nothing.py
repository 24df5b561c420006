"""Loads that used to lose, double or hide rows."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lodgeline.operators.gates import GateFailed
from lodgeline.operators.inject import inject_values
from lodgeline.plans import audits, migration
from lodgeline.sources import layers
from lodgeline.sources.files import read_source
from lodgeline.streaming import landing
from lodgeline.tables import BOOKINGS, SPECS, TABLE_ORDER


def _landed(spark, sf, folder, names):
    """Made-up landing files of a few bookings each."""
    rows = read_source(spark, sf, "booking_landings").limit(5 * len(names)).drop("file_name")
    for name in names:
        rows.limit(5).withColumn("file_name", F.lit(name)).write.parquet(f"{folder}/{name}")


def test_old_files_and_half_written_seed_are_loaded(spark, sf0001, scratch):
    _landed(spark, sf0001, f"{scratch}/in", ["new", "old"])
    long_ago = dt.datetime.now().timestamp() - 30 * 86400
    for file in os.scandir(f"{scratch}/in/old"):
        os.utime(file.path, (long_ago, long_ago))
    os.makedirs(f"{scratch}/raw/seed/_temporary/0")
    base = read_source(spark, sf0001, "bookings").limit(7)
    out = landing.load_incremental(spark, base, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ckpt", f"{scratch}/ledger")
    counts = {r["file_name"]: r["count"] for r in out.groupBy("file_name").count().collect()}
    assert counts == {None: 7, "new": 5, "old": 5}


def test_second_ingestion_doubles_nothing(spark, sf0001, scratch):
    layout = layers.Layout(scratch)
    sources = {t: f"{sf0001}/{t}.parquet" for t in TABLE_ORDER}
    totals = []
    for _ in range(2):
        layers.ingest_raw(spark, sources, layout.landing, {t: 1 for t in TABLE_ORDER})
        totals.append([r["rows_total"] for r in layers.load_raw_layer(spark, layout, ("hotels",)).collect()])
    assert totals[0] == totals[1]


def test_rows_that_differ_in_where_null_stands_stay_apart(spark):
    rows = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string").withColumn("c", F.lit("old"))
    out = inject_values(rows, "c", "new", 1, seed=3).collect()
    assert {(r.a, r.b) for r in out} == {(None, "x"), ("x", None)} and sorted(r.c for r in out) == ["new", "old"]


def test_copy_is_found_beside_a_file_that_differs_in_where_null_stands(spark):
    def row(name, minute, check_in, check_out):
        return (name, dt.datetime(2024, 6, 1, 0, minute), 1, 1, 1, check_in, check_out, 1.0, "EUR", 1)

    rows = [row("a", 0, None, "20240101"), row("b", 1, "20240101", None), row("c", 2, "20240101", None)]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BOOKINGS.raw_schema.fields)
    found = audits.repeated_landing_files(spark.createDataFrame(rows, f"file_name string, landed_at timestamp, {columns}"))
    assert [(r.file_name, r.copy_of) for r in found.collect()] == [("c", "b")]


def test_published_table_follows_its_new_location(spark, scratch):
    for n in (1, 2):
        layers.publish_table(spark, spark.range(n), f"{scratch}/v{n}", "published_twice")
        assert spark.table("published_twice").count() == n
    spark.sql("DROP TABLE published_twice")


def test_failed_run_logs_its_own_failure(spark, sf0001, scratch):
    layout = layers.Layout(scratch)
    sources = {t: f"{sf0001}/{t}.parquet" for t in TABLE_ORDER}
    with pytest.raises(migration.IngestionGateFailed):
        migration.migrate(spark, sources, layout, min_rows={"hotels": 10**9})
    log = spark.read.parquet(layout.meta("gate_log")).collect()
    assert [(r.table_name, r.status) for r in log] == [("hotels", "FAILED")]


def _damage_middle(path):
    """Overwrite bytes of the first column's data; the footer stays sound. The damage is made up for the test."""
    with open(path, "r+b") as file:
        file.seek(os.path.getsize(path) // 3)
        file.write(b"\x5a" * 4000)


def test_file_damaged_in_the_middle_adds_no_rows(spark, scratch):
    rows = spark.range(200_000).select(F.col("id").alias("booking_id"), F.sha2(F.col("id").cast("string"), 256).alias("currency"))
    rows.repartition(2).write.parquet(f"{scratch}/t")
    files = sorted(f.path for f in os.scandir(f"{scratch}/t") if f.name.endswith(".parquet"))
    whole = spark.read.parquet(files[1]).count()
    _damage_middle(files[0])
    assert layers.load_tolerant(spark, f"{scratch}/t", rows.schema).count() == whole


def test_landing_file_damaged_in_the_middle_is_skipped_whole(spark, scratch):
    for name in ("sound", "hurt"):
        (spark.range(50_000).select(F.lit(name).alias("file_name"), F.lit(dt.datetime(2024, 6, 1)).alias("landed_at"),
                                    F.col("id").alias("booking_id"), F.sha2(F.col("id").cast("string"), 256).alias("check_in"))
         .coalesce(1).write.parquet(f"{scratch}/in/{name}"))
    hurt = next(f.path for f in os.scandir(f"{scratch}/in/hurt") if f.name.endswith(".parquet"))
    _damage_middle(hurt)
    out = landing.load_incremental(spark, None, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ckpt", f"{scratch}/ledger")
    assert {r["file_name"]: r["count"] for r in out.groupBy("file_name").count().collect()} == {"sound": 50_000}
    audit = {(r.status, r.rows_loaded) for r in landing.load_audit(spark, f"{scratch}/ledger", f"{scratch}/in").collect()}
    assert audit == {("LOADED", 50_000), ("SKIPPED", 0)}


def test_null_key_stops_the_run_before_staging_is_replaced(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setitem(SPECS, "customers", replace(SPECS["customers"], not_null=("customer_id",)))
    layout = layers.Layout(f"{scratch}/target")
    sources = {t: f"{sf0001}/{t}.parquet" for t in TABLE_ORDER}
    few = {t: 1 for t in TABLE_ORDER}
    migration.migrate(spark, sources, layout, min_rows=few, stop_after="cleaning")
    before = spark.read.parquet(layout.staging("customers")).count()
    customers = read_source(spark, sf0001, "customers")
    customers.withColumn("customer_id", F.lit(None).cast(customers.schema["customer_id"].dataType)).write.parquet(f"{scratch}/null-keys")
    with pytest.raises(GateFailed):
        migration.migrate(spark, sources | {"customers": f"{scratch}/null-keys"}, layout, min_rows=few)
    staged = spark.read.parquet(layout.staging("customers"))
    assert staged.count() == before and staged.filter("customer_id is null").count() == 0
