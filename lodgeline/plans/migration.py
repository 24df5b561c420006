"""The whole migration in one Spark application, and the run bookkeeping around it.

Order: gate and ingest RAW, clean the three tables straight into the staging and
quarantine locations, load (verify and count) those tables, publish the analytics star
join, reconcile counts read back from the written layers. Writing in place avoids a
second copy of the clean data; a damaged file found by the load step stops the run. Every sink is replaced, never appended, so a rerun or a restart after an
interruption ends with exactly the contents of a single run. Blocking gates run before
any write of the layers they protect.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.numbers import now_utc
from lodgeline.operators import gates
from lodgeline.operators.profile import union_table_counts
from lodgeline.plans import cleaning, reconcile
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.sources.files import write_parquet
from lodgeline.sources.layers import (Layout, bind_layers, declared_tables, ingest_raw, publish_table,
                                      run_concurrently, settle_written_tables)
from lodgeline.tables import SPECS, TABLE_ORDER

STEPS = ("ingest_raw", "hotels_clean", "customers_clean", "bookings_clean", "load_staging_layer",
         "bookings_enriched", "reconciliation_report")

DEFAULT_MIN_ROWS = {t: SPECS[t].min_rows for t in TABLE_ORDER}


class IngestionGateFailed(gates.GateFailed):
    """An ingestion gate failed; nothing was cleaned, loaded or published."""


@dataclass
class MigrationRun:
    layout: Layout
    ingest: list = field(default_factory=list)
    cleaning: dict = field(default_factory=dict)
    steps: list = field(default_factory=list)
    completed: bool = False


def _timed(run: MigrationRun, step: str, fn):
    start = time.perf_counter()
    out = fn()
    run.steps.append((step, len(run.steps) + 1, time.perf_counter() - start))
    return out


def layer_counts_frame(spark: SparkSession, layout: Layout) -> DataFrame:
    """(layer, tbl, rows) for the ten layer tables, from the written files in one job."""
    frames = {(d.layer, d.table_name): spark.read.schema(d.schema).parquet(d.location)
              for d in declared_tables(layout)}
    return union_table_counts(frames)


def split_counts_from_layers(counts: DataFrame) -> DataFrame:
    """(table_name, source_rows, staging_rows, error_rows) pivoted from layer counts."""
    table_of = F.regexp_replace("tbl", "_errors$", "")
    return (counts.filter(F.col("layer") != "analytics").withColumn("table_name", table_of)
            .groupBy("table_name").agg(
                F.max(F.when(F.col("layer") == "raw", F.col("rows"))).alias("source_rows"),
                F.max(F.when(F.col("layer") == "staging", F.col("rows"))).alias("staging_rows"),
                F.max(F.when(F.col("layer") == "quarantine", F.col("rows"))).alias("error_rows")))


def ingest_gate(spark: SparkSession, layout: Layout, min_rows: Mapping[str, int]) -> DataFrame:
    """The minimum-row gate over what the run's ingestion found."""
    return gates.gate_min_rows(spark.read.parquet(layout.meta("ingest")).select(
        "table_name", F.col("rows_ingested").alias("observed")), min_rows)


def migrate(spark: SparkSession, sources: Mapping[str, str], layout: Layout,
            min_rows: Mapping[str, int] | None = None, min_ratio: float = gates.DEFAULT_MIN_RATIO,
            max_error_rate: float = gates.DEFAULT_MAX_ERROR_RATE, run_ts: dt.datetime | None = None,
            stop_after: str | None = None, database_prefix: str | None = None) -> MigrationRun:
    """Run the migration from source paths into ``layout``; see the module docstring.

    ``stop_after`` names a step after which the run returns early, as an interrupted run
    would. A failing ingestion gate raises :class:`IngestionGateFailed` before cleaning.
    With ``database_prefix`` (may be empty) the ten tables can be queried by name, as
    ``<prefix>analytics.bookings_enriched``. They are bound once the run is complete, so
    with a new layout for each run, readers keep the tables of the last complete one.
    """
    min_rows = dict(DEFAULT_MIN_ROWS, **(min_rows or {}))
    run_ts = run_ts or now_utc()
    run = MigrationRun(layout)

    ingest = _timed(run, "ingest_raw", lambda: ingest_raw(spark, sources, layout.raw, min_rows))
    run.ingest = [r.asDict() for r in ingest.collect()]
    write_parquet(ingest, layout.meta("ingest"))
    if len(run.ingest) < len(TABLE_ORDER) or not all(r["passed"] for r in run.ingest):
        # The log tells of this run, not of an earlier one that passed.
        write_parquet(gates.min_rows_log(ingest_gate(spark, layout, min_rows)), layout.meta("gate_log"))
        raise IngestionGateFailed(f"ingestion gate failed: {run.ingest}")
    if stop_after == "ingest_raw":
        return run

    # No table is replaced unless all three have the columns that cleaning needs.
    required = gates.gate_required_columns(spark, {t: spark.read.parquet(layout.raw(t)).columns for t in TABLE_ORDER},
                                           {t: SPECS[t].required for t in TABLE_ORDER})
    write_parquet(required, layout.meta("gate_required_columns"))
    required = spark.read.parquet(layout.meta("gate_required_columns"))
    if required.filter(~F.col("passed")).count():
        write_parquet(gates.min_rows_log(ingest_gate(spark, layout, min_rows)).unionByName(
            gates.required_log(required)), layout.meta("gate_log"))
        gates.enforce(required, "required source columns")

    # Nor unless what cleaning will write keeps the NOT NULL columns of all three.
    cleaned = {t: cleaning.clean_frame(spark.read.parquet(layout.raw(t)), SPECS[t]) for t in TABLE_ORDER}
    write_parquet(gates.gate_not_null(cleaned, {t: SPECS[t].not_null for t in TABLE_ORDER}), layout.meta("gate_not_null"))
    gates.enforce(spark.read.parquet(layout.meta("gate_not_null")), "staging not-null constraints")

    # The three tables are independent: their cleaning jobs run side by side.
    results = run_concurrently([lambda t=t: cleaning.run_cleaning_job(
        spark, SPECS[t], spark.read.parquet(layout.raw(t)), layout.staging(t), layout.quarantine(t), run_ts)
        for t in TABLE_ORDER])
    for t, res in zip(TABLE_ORDER, results):
        run.cleaning[t] = res
        run.steps.append((f"{t}_clean", len(run.steps) + 1, res.elapsed_seconds))
    if stop_after == "cleaning":
        return run

    # The cleaning jobs wrote into the table locations; loading verifies and counts them.
    loaded = _timed(run, "load_staging_layer", lambda: settle_written_tables(spark, layout))
    write_parquet(loaded, layout.meta("load_staging_layer"))

    def _publish():
        staged = {t: spark.read.schema(SPECS[t].clean_schema).parquet(layout.staging(t)) for t in TABLE_ORDER}
        publish_table(spark, enrich_bookings(staged["bookings"], staged["customers"], staged["hotels"]),
                      layout.analytics())

    _timed(run, "bookings_enriched", _publish)

    def _reconcile():
        counts = layer_counts_frame(spark, layout)
        write_parquet(counts, layout.meta("layer_counts"))
        counts = spark.read.parquet(layout.meta("layer_counts"))
        analytics = counts.filter(F.col("layer") == "analytics").select("rows")
        report = reconcile.reconciliation_report(split_counts_from_layers(counts), analytics, min_ratio,
                                                 max_error_rate)
        write_parquet(report, layout.meta("reconciliation_report"))
        split = split_counts_from_layers(counts)
        log = gates.gate_log(
            ingest_gate(spark, layout, min_rows),
            gates.gate_required_columns(
                spark, {t: spark.read.parquet(layout.raw(t)).columns for t in TABLE_ORDER},
                {t: SPECS[t].required for t in TABLE_ORDER}),
            gates.gate_row_ratio(split, min_ratio), gates.gate_error_rate(split, max_error_rate))
        write_parquet(log, layout.meta("gate_log"))

    _timed(run, "reconciliation_report", _reconcile)
    _write_run_metrics(spark, run)
    if database_prefix is not None:
        bind_layers(spark, layout, database_prefix)
    run.completed = True
    return run


def _write_run_metrics(spark: SparkSession, run: MigrationRun) -> None:
    layout = run.layout
    split_rows = [(t, r.input_rows, r.clean_rows, r.error_rows, float(r.elapsed_seconds))
                  for t, r in run.cleaning.items()]
    write_parquet(spark.createDataFrame(split_rows, SPLIT_METRICS_SCHEMA), layout.meta("split_metrics"))
    profile_rows = []
    for t, r in run.cleaning.items():
        for pos, (c, n) in enumerate(r.null_counts.items(), 1):
            profile_rows.append((t, pos, c, n, r.input_rows))
    write_parquet(spark.createDataFrame(profile_rows, NULL_PROFILE_SCHEMA), layout.meta("null_profile"))
    write_parquet(spark.createDataFrame(run.steps, STEP_SCHEMA), layout.meta("step_durations"))


SPLIT_METRICS_SCHEMA = ("table_name string, input_rows bigint, clean_rows bigint, error_rows bigint, "
                        "elapsed_seconds double")
NULL_PROFILE_SCHEMA = "table_name string, position int, column_name string, null_count bigint, row_count bigint"
STEP_SCHEMA = "step string, position int, elapsed_seconds double"


def report_of(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.meta("reconciliation_report")).select(*reconcile.REPORT_COLUMNS)


def layer_counts_by_table(counts: DataFrame) -> DataFrame:
    """(table_name, raw_rows, staging_rows, quarantine_rows, analytics_rows) from (layer, tbl, rows)."""
    tables = split_counts_from_layers(counts).select(
        "table_name", F.col("source_rows").alias("raw_rows"), F.col("staging_rows"),
        F.col("error_rows").alias("quarantine_rows"), F.lit(None).cast("bigint").alias("analytics_rows"))
    analytics = counts.filter(F.col("layer") == "analytics").select(
        F.col("tbl").alias("table_name"), F.lit(None).cast("bigint").alias("raw_rows"),
        F.lit(None).cast("bigint").alias("staging_rows"), F.lit(None).cast("bigint").alias("quarantine_rows"),
        F.col("rows").cast("bigint").alias("analytics_rows"))
    return tables.unionByName(analytics)


def rerun_counts(spark: SparkSession, sources: Mapping[str, str], layout: Layout) -> DataFrame:
    """Run, interrupt and restart, then rerun in a new session; (layer, table_name, rows_first, rows_second).

    The first figure is taken after a run stopped after cleaning and restarted from the
    start; the second after a complete rerun in a new session over the same target.
    Contents are checked too: each table's order-independent fingerprint must not change.
    """
    from lodgeline.operators.multiset import content_fingerprint

    def snapshot(session: SparkSession) -> dict:
        out = {}
        for d in declared_tables(layout):
            # The rejection instant is per run by design; every other value must be identical.
            df = session.read.schema(d.schema).parquet(d.location).drop("error_timestamp")
            row = content_fingerprint(df).first()
            out[(d.layer, d.table_name)] = (int(row["rows"]), str(row["fingerprint"]))
        return out

    migrate(spark, sources, layout, stop_after="cleaning")
    migrate(spark, sources, layout)
    first = snapshot(spark)
    second_session = spark.newSession()
    migrate(second_session, sources, layout)
    second = snapshot(second_session)
    changed = [k for k in first if first[k][1] != second[k][1]]
    if changed:
        raise AssertionError(f"rerun changed table contents: {changed}")
    rows = [(layer, tbl, first[(layer, tbl)][0], second[(layer, tbl)][0]) for (layer, tbl) in first]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_first bigint, rows_second bigint")
