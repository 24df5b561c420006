"""File loads, layer declaration, ingestion gates and migration reruns."""

import os

import pytest
from pyspark.sql import functions as F

from lodgeline import jobs
from lodgeline.__main__ import main
from lodgeline.plans import migration
from lodgeline.sources import layers
from lodgeline.sources.audit import empty_files, sound_files
from lodgeline.sources.files import load_by_name, path_exists, source_path, write_parquet
from lodgeline.tables import BOOKINGS, CUSTOMERS, TABLE_ORDER


def test_path_exists(spark, sf0001, scratch):
    assert path_exists(spark, source_path(sf0001, "hotels"))
    assert not path_exists(spark, os.path.join(scratch, "nothing-here"))
    empty = os.path.join(scratch, "empty-folder")
    os.makedirs(empty)
    assert path_exists(spark, empty)


def test_tolerant_load_skips_bad_files_and_strict_load_fails(spark, sf0001, scratch):
    folder = os.path.join(scratch, "customers")
    src = spark.read.parquet(source_path(sf0001, "customers"))
    write_parquet(src.repartition(3), folder)
    open(os.path.join(folder, "part-zero.parquet"), "wb").close()
    with open(os.path.join(folder, "part-junk.parquet"), "wb") as fh:
        fh.write(b"not parquet at all" * 10)  # made-up damaged file for the test
    loaded = layers.load_tolerant(spark, folder, CUSTOMERS.raw_schema)
    assert loaded.count() == src.count()
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0
    with pytest.raises(Exception):
        load_by_name(spark, folder, CUSTOMERS.raw_schema).count()
    sound, damaged = sound_files(spark, [folder], CUSTOMERS.raw_schema)
    assert [os.path.basename(p) for p in empty_files(spark, folder)] == ["part-zero.parquet"]
    assert [os.path.basename(p) for p in damaged] == ["part-junk.parquet"] and len(sound) >= 3


def test_load_by_name_reorders_drops_and_fills(spark, sf0001, scratch):
    b = spark.read.parquet(source_path(sf0001, "bookings"))
    folder = os.path.join(scratch, "renamed")
    cols = [c for c in reversed(b.columns) if c != "currency"]
    write_parquet(b.select(*[F.col(c).alias(c.upper()) for c in cols], F.lit("x").alias("EXTRA")), folder)
    out = load_by_name(spark, folder, BOOKINGS.raw_schema)
    assert out.columns == [f.name for f in BOOKINGS.raw_schema.fields]
    expected = b.withColumn("currency", F.lit(None).cast("string"))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_declare_layers_is_repeatable(spark, scratch):
    layout = layers.Layout(os.path.join(scratch, "declared"))
    first = layers.declare_layers(spark, layout, database_prefix="t_")
    second = layers.declare_layers(spark, layout, database_prefix="t_")
    rows = first.collect()
    assert len(rows) == 75 and sorted(map(tuple, rows)) == sorted(map(tuple, second.collect()))
    not_null = {(r["layer"], r["table_name"], r["column_name"]) for r in rows if not r["nullable"]}
    assert not_null == {("staging", "hotels", "city"), ("staging", "customers", "email"),
                        ("staging", "bookings", "price")}
    assert spark.table("t_staging.bookings").count() == 0


def test_ingest_stops_at_first_failure(spark, sf0001, scratch):
    layout = layers.Layout(os.path.join(scratch, "ingest"))
    sources = {t: source_path(sf0001, t) for t in TABLE_ORDER}
    out = layers.ingest_raw(spark, sources, layout.raw, {"hotels": 5, "customers": 10 ** 9, "bookings": 5})
    rows = [tuple(r) for r in out.collect()]
    assert [r[0] for r in rows] == ["hotels", "customers"] and rows[1][3:] == (False, "too_few")
    assert path_exists(spark, layout.raw("hotels")) and not path_exists(spark, layout.raw("bookings"))
    sources["hotels"] = os.path.join(scratch, "missing")
    out = layers.ingest_raw(spark, sources, layout.raw, {"hotels": 5, "customers": 5, "bookings": 5}).collect()
    assert [tuple(r) for r in out] == [("hotels", None, 5, False, "missing")]


SMALL_MINIMUMS = {"hotels": 1, "customers": 1, "bookings": 1}


def test_migration_rerun_and_restart_change_nothing(spark, sf0001, scratch):
    sources = {t: source_path(sf0001, t) for t in TABLE_ORDER}
    layout = layers.Layout(os.path.join(scratch, "mig"))
    migration.migrate(spark, sources, layout, min_rows=SMALL_MINIMUMS, stop_after="cleaning")
    migration.migrate(spark, sources, layout, min_rows=SMALL_MINIMUMS)
    first = {(r["layer"], r["tbl"]): r["rows"] for r in migration.layer_counts_frame(spark, layout).collect()}
    migration.migrate(spark.newSession(), sources, layout, min_rows=SMALL_MINIMUMS, database_prefix="m_")
    for (layer, table), rows in first.items():
        assert spark.table(f"m_{layer}.{table}").count() == rows
    assert main(["layer_counts", sf0001, "--target", layout.root]) == 0  # sf0.001 itself is too small to migrate
    assert jobs.reconciliation_report(spark, sf0001, target=layout.root).count() == 4
    second = {(r["layer"], r["tbl"]): r["rows"] for r in migration.layer_counts_frame(spark, layout).collect()}
    assert first == second and len(first) == 10
    for t in TABLE_ORDER:
        assert first[("raw", t)] == spark.read.parquet(sources[t]).count()
    report = migration.report_of(spark, layout).collect()
    assert len(report) == 4 and {r["table_name"] for r in report if r["slo"] is None} == {"bookings_enriched"}
    steps = spark.read.parquet(layout.meta("step_durations")).orderBy("position").collect()
    assert [r["step"] for r in steps] == list(migration.STEPS) and all(r["elapsed_seconds"] > 0 for r in steps)


def test_failed_ingestion_gate_stops_before_cleaning(spark, sf0001, scratch):
    sources = {t: source_path(sf0001, t) for t in TABLE_ORDER}
    layout = layers.Layout(os.path.join(scratch, "gated"))
    with pytest.raises(migration.IngestionGateFailed):
        migration.migrate(spark, sources, layout)  # default minimums: 21 hotels < 40
    assert not path_exists(spark, layout.job_clean("hotels")) and not path_exists(spark, layout.staging("hotels"))


def test_raw_layer_load_adds_nothing_on_rerun(spark, sf0001, scratch):
    layout = layers.Layout(os.path.join(scratch, "rawload"))
    sources = {t: source_path(sf0001, t) for t in TABLE_ORDER}
    layers.ingest_raw(spark, sources, layout.landing, SMALL_MINIMUMS).collect()
    first = {r["table_name"]: (r["rows_loaded"], r["rows_total"]) for r in layers.load_raw_layer(spark, layout).collect()}
    second = {r["table_name"]: (r["rows_loaded"], r["rows_total"]) for r in layers.load_raw_layer(spark, layout).collect()}
    for t in TABLE_ORDER:
        n = spark.read.parquet(sources[t]).count()
        assert first[t] == (n, n) and second[t] == (0, n)


def test_raw_layer_follows_a_changed_source(spark, sf0001, scratch):
    layout = layers.Layout(os.path.join(scratch, "changed"))
    hotels = spark.read.parquet(source_path(sf0001, "hotels"))
    states = {"first": hotels, "second": hotels.filter("hotel_id % 3 > 0").withColumn("city", F.lit("Oslo"))}
    for name, rows in states.items():
        rows.write.parquet(f"{scratch}/{name}")
        for loaded in (rows.count(), 0):
            layers.ingest_raw(spark, {"hotels": f"{scratch}/{name}"}, layout.landing, {"hotels": 1}, ("hotels",)).collect()
            out = layers.load_raw_layer(spark, layout, ("hotels",)).first()
            assert (out.rows_loaded, out.rows_total) == (loaded, rows.count())
        raw = spark.read.parquet(layout.raw("hotels"))
        assert raw.exceptAll(rows).isEmpty() and rows.exceptAll(raw).isEmpty()


def test_in_place_load_counts_and_stops_at_damage(spark, sf0001, scratch):
    sources = {t: source_path(sf0001, t) for t in TABLE_ORDER}
    layout = layers.Layout(os.path.join(scratch, "inplace"))
    migration.migrate(spark, sources, layout, min_rows=SMALL_MINIMUMS, stop_after="cleaning")
    clean = {t: spark.read.parquet(layout.staging(t)).count() for t in TABLE_ORDER}
    open(os.path.join(layout.staging("customers"), "part-zero.parquet"), "wb").close()
    out = {(r["layer"], r["table_name"]): (r["rows_loaded"], r["files_skipped"])
           for r in layers.settle_written_tables(spark, layout).collect()}
    assert out[("staging", "hotels")] == (clean["hotels"], 0)
    assert out[("staging", "customers")] == (clean["customers"], 1)
    assert out[("staging", "bookings")] == (clean["bookings"], 0)
    with open(os.path.join(layout.staging("hotels"), "part-junk.parquet"), "wb") as fh:
        fh.write(b"damaged" * 20)  # made-up corrupt file for the test
    with pytest.raises(layers.DamagedTableError, match="part-junk"):
        layers.settle_written_tables(spark, layout)


def test_missing_required_column_stops_the_cleaning_job(spark, sf0001, scratch):
    from lodgeline.plans.cleaning import MissingColumnsError, run_cleaning_job
    from lodgeline.tables import HOTELS

    hotels = spark.read.parquet(source_path(sf0001, "hotels")).withColumnRenamed("city", "CITY")
    with pytest.raises(MissingColumnsError) as err:
        run_cleaning_job(spark, HOTELS, hotels, os.path.join(scratch, "c"), os.path.join(scratch, "e"))
    assert err.value.missing == ["city"]
    assert not path_exists(spark, os.path.join(scratch, "c")) and not path_exists(spark, os.path.join(scratch, "e"))


def test_path_exists_for_undecodable_file(spark, scratch):
    path = os.path.join(scratch, "junk.parquet")
    with open(path, "wb") as fh:
        fh.write(b"not a table")  # made-up damaged file for the test
    assert path_exists(spark, path)
