"""Entry points: one function per job, each taking ``(spark, source_root)``.

``source_root`` is a folder holding the source tables as ``<table>.parquet``. Jobs that
write layers put them in a fresh folder under the shared root named by
``spark.checkpoint.dir`` and return what they read back from the written tables, so the
returned DataFrame is the published result rather than an unwritten plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import gates
from lodgeline.operators.multiset import differing_parts, multiset_difference
from lodgeline.plans import audits, cleaning, enrich, migration, reconcile, upkeep
from lodgeline.session import new_run_dir
from lodgeline.sources import layers
from lodgeline.sources.files import path_exists, read_if_any, read_source, source_path
from lodgeline.sources.versions import Target, Version
from lodgeline.tables import BOOKINGS, SPECS, TABLE_ORDER


def _sources(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_root, t) for t in TABLE_ORDER}


def _clean_frames(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    src = _sources(spark, source_root)
    return {t: cleaning.clean_frame(src[t], SPECS[t]) for t in TABLE_ORDER}


def _run_cleaning(spark: SparkSession, source_root: str, table: str) -> cleaning.CleaningResult:
    spec = SPECS[table]
    run = new_run_dir(spark, f"clean-{table}")
    return cleaning.run_cleaning_job(spark, spec, read_source(spark, source_root, table),
                                     f"{run}/staging/{table}", f"{run}/quarantine/{spec.error_table}")


def _clean_output(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    res = _run_cleaning(spark, source_root, table)
    return spark.read.schema(SPECS[table].clean_schema).parquet(res.clean_path)


def _error_output(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    res = _run_cleaning(spark, source_root, table)
    return spark.read.schema(SPECS[table].error_schema).parquet(res.error_path)


# Cleaning jobs: each run writes the staging and quarantine output of its table.

def hotels_clean(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean hotels: city present, rating known and not the 0 sentinel; values unchanged."""
    return _clean_output(spark, source_root, "hotels")


def hotels_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantined hotels: one record per broken rule, with reason and rejection time."""
    return _error_output(spark, source_root, "hotels")


def customers_clean(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean customers: email present, signup date an exact yyyyMMdd date, typed as date."""
    return _clean_output(spark, source_root, "customers")


def customers_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantined customers: one record per broken rule, raw text kept."""
    return _error_output(spark, source_root, "customers")


def bookings_clean(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean typed bookings: labelled status, parsed dates, signed stay length."""
    return _clean_output(spark, source_root, "bookings")


def bookings_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantined bookings: first matching rule only, raw values plus status label."""
    return _error_output(spark, source_root, "bookings")


def bookings_enriched(spark: SparkSession, source_root: str) -> DataFrame:
    """The wide analytics table, published by replacing the previous one."""
    clean = _clean_frames(spark, source_root)
    enriched = enrich.enrich_bookings(clean["bookings"], clean["customers"], clean["hotels"])
    path = layers.Layout(new_run_dir(spark, "analytics")).analytics()
    layers.publish_table(spark, enriched, path)
    return spark.read.parquet(path)


# Routing audits: computed from the sources, written nowhere.

def unrouted_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Source rows that reach neither the clean nor the quarantine output."""
    src = _sources(spark, source_root)
    return audits.unrouted_rows(src)


def routing_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Per table: input, clean, error records, rejected, two-reason and unrouted rows."""
    return audits.routing_summary(_sources(spark, source_root))


def orphan_bookings(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean bookings the analytics join drops, with the status of customer and hotel."""
    src = _sources(spark, source_root)
    return enrich.orphan_bookings(cleaning.clean_frame(src["bookings"], BOOKINGS), src["customers"], src["hotels"])


def enriched_fanout(spark: SparkSession, source_root: str) -> DataFrame:
    """Booking triples the analytics join emits more than once."""
    clean = _clean_frames(spark, source_root)
    return enrich.enriched_fanout(clean["bookings"], clean["customers"], clean["hotels"])



def multi_reason_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Hotels and customers rows rejected for two reasons at once."""
    return audits.multi_reason_rows(_sources(spark, source_root))


def error_reason_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantine records and distinct keys per table and reason."""
    return audits.error_reason_counts(_sources(spark, source_root))


def key_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct keys per table that reach staging, quarantine, both or neither."""
    return audits.key_reconciliation(_sources(spark, source_root))


def duplicate_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Key values held by several rows, with their number of distinct versions."""
    return audits.duplicate_keys(_sources(spark, source_root))


def repeated_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Whole rows that arrive more than once."""
    return audits.repeated_rows(_sources(spark, source_root))


def status_labels(spark: SparkSession, source_root: str) -> DataFrame:
    """Status codes of the bookings source with their labels and row counts."""
    return audits.status_labels(read_source(spark, source_root, "bookings"))


def date_parse_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct date strings that fail yyyyMMdd parsing, with counts."""
    return audits.date_parse_audit(_sources(spark, source_root))


def bad_stay_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean bookings whose stay is unknown or not positive."""
    return audits.bad_stay_dates(read_source(spark, source_root, "bookings"))


def distinct_key_estimate(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact row counts next to sketch estimates of distinct keys, per large table."""
    frames = {t: (read_source(spark, source_root, t), SPECS[t].key) for t in TABLE_ORDER}
    frames["booking_landings"] = (read_source(spark, source_root, "booking_landings"), "booking_id")
    return audits.distinct_key_estimate(frames)


def null_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """NULL count of every source column before cleaning."""
    return audits.null_profiles(_sources(spark, source_root))


# Quality gates over the sources.

SPLIT_COUNTS = "table_name string, staging_rows bigint, error_rows bigint, source_rows bigint"


def _counts_of(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, staging_rows, error_rows, source_rows): one scan per table.

    The result is a row per table; it is computed once and held as a small local frame so that
    several gates can read it without rescanning the sources.
    """
    counts = audits.routing_summary(sources).select(
        "table_name", F.col("clean_rows").alias("staging_rows"), F.col("error_records").alias("error_rows"),
        F.col("input_rows").alias("source_rows"))
    return spark.createDataFrame(counts.collect(), SPLIT_COUNTS)


def _split_counts(spark: SparkSession, source_root: str) -> DataFrame:
    return _counts_of(spark, _sources(spark, source_root))


def _locations(source_root: str) -> dict[str, str]:
    return {t: source_path(source_root, t) for t in TABLE_ORDER}


def gate_source_exists(spark: SparkSession, source_root: str) -> DataFrame:
    """Whether each source table exists where the migration expects it."""
    return gates.gate_source_exists(spark, _locations(source_root), lambda p: path_exists(spark, p))


def _present(spark: SparkSession, source_root: str) -> dict[str, DataFrame | None]:
    """The sources that can be read; None for one that is missing or has no files."""
    return {t: read_if_any(spark, path) if path_exists(spark, path) else None for t, path in _locations(source_root).items()}


def _observed_rows(spark: SparkSession, source_root: str, sources: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, observed) for every table: 0 if its folder is empty, NULL if there is none."""
    absent = [(t, 0 if path_exists(spark, source_path(source_root, t)) else None) for t, df in sources.items() if df is None]
    out = spark.createDataFrame(absent, "table_name string, observed bigint")
    present = {t: df for t, df in sources.items() if df is not None}
    return out.unionByName(audits.row_counts(present).withColumnRenamed("rows", "observed")) if present else out


def gate_min_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Each source is non-empty and holds at least its minimum rows."""
    return gates.gate_min_rows(_observed_rows(spark, source_root, _present(spark, source_root)), migration.DEFAULT_MIN_ROWS)


def _required(spark: SparkSession, sources: dict[str, DataFrame | None]) -> DataFrame:
    return gates.gate_required_columns(spark, {t: df.columns if df is not None else [] for t, df in sources.items()},
                                       {t: SPECS[t].required for t in TABLE_ORDER})


def gate_required_columns(spark: SparkSession, source_root: str) -> DataFrame:
    """Every required column name is present in each source; reads no rows."""
    return _required(spark, _present(spark, source_root))


def gate_not_null(spark: SparkSession, source_root: str) -> DataFrame:
    """The NOT NULL columns of the clean outputs hold no NULL."""
    return gates.gate_not_null(_clean_frames(spark, source_root), {t: SPECS[t].not_null for t in TABLE_ORDER})


def gate_row_ratio(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean rows over source rows reach the minimum ratio."""
    return gates.gate_row_ratio(_split_counts(spark, source_root))


def gate_error_rate(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantine records over source rows stay under the maximum rate."""
    return gates.gate_error_rate(_split_counts(spark, source_root))


def slo_verdict(spark: SparkSession, source_root: str) -> DataFrame:
    """PASSED only when both the retention and the error-rate checks pass."""
    return gates.slo_verdict(_split_counts(spark, source_root))


def gate_log(spark: SparkSession, source_root: str) -> DataFrame:
    """One record per gate and table, kept as a table; a source that can't be cleaned fails its gates."""
    sources = _present(spark, source_root)
    observed = _observed_rows(spark, source_root, sources)
    observed = spark.createDataFrame(observed.collect(), observed.schema)  # a row per table
    whole = {t: df for t, df in sources.items() if df is not None and not gates.missing_required(df.columns, SPECS[t].required)}
    counted = _counts_of(spark, whole) if whole else spark.createDataFrame([], SPLIT_COUNTS)
    split = observed.join(counted.drop("source_rows"), "table_name", "left").select(
        "table_name", F.col("observed").alias("source_rows"), "staging_rows", "error_rows")
    path = layers.Layout(new_run_dir(spark, "gates")).meta("gate_log")
    layers.write_parquet(gates.gate_log(gates.gate_min_rows(observed, migration.DEFAULT_MIN_ROWS), _required(spark, sources),
                                        gates.gate_row_ratio(split), gates.gate_error_rate(split)), path)
    return spark.read.parquet(path)


# Layers and the whole migration.

def _migrated(spark: SparkSession, source_root: str, label: str, target: str | None) -> Version:
    """The finished migration under ``target``, which is only read, or else a new one in a fresh folder."""
    at = Target(target.rstrip("/") if target else new_run_dir(spark, label))
    if not target:
        upkeep.migrate_into(spark, _locations(source_root), at)
    version = at.current(spark)
    if version is None:
        raise ValueError(f"nothing has been migrated to {target} yet")
    return version


def ingest_raw(spark: SparkSession, source_root: str) -> DataFrame:
    """Gate and copy each source into RAW, stopping at the first failing table."""
    layout = layers.Layout(new_run_dir(spark, "ingest"))
    out = layers.ingest_raw(spark, _locations(source_root), layout.raw, migration.DEFAULT_MIN_ROWS)
    path = layout.meta("ingest")
    layers.write_parquet(out, path)
    return spark.read.parquet(path)


def raw_copy_diff(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows whose copies differ between each source and its RAW copy."""
    layout = layers.Layout(new_run_dir(spark, "rawdiff"))
    gates.enforce(layers.ingest_raw(spark, _locations(source_root), layout.raw, migration.DEFAULT_MIN_ROWS), "ingestion")
    parts = []
    for t in TABLE_ORDER:
        src = read_source(spark, source_root, t)
        raw = spark.read.schema(src.schema).parquet(layout.raw(t)) if path_exists(spark, layout.raw(t)) \
            else spark.createDataFrame([], src.schema)
        parts.append(multiset_difference(*differing_parts(src, raw), SPECS[t].key, t, "missing_in_raw", "extra_in_raw"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declare_layers(spark: SparkSession, source_root: str) -> DataFrame:
    """Create the four layers and their ten typed tables; returns the catalog."""
    schemas = {t: read_source(spark, source_root, t).schema for t in TABLE_ORDER}
    return layers.declare_layers(spark, layers.Layout(new_run_dir(spark, "declare")), raw_schemas=schemas)


def load_staging_layer(spark: SparkSession, source_root: str) -> DataFrame:
    """Run the three cleaning jobs, then load their outputs into staging and quarantine."""
    layout = layers.Layout(new_run_dir(spark, "staging"))
    layers.run_concurrently([lambda t=t: cleaning.run_cleaning_job(
        spark, SPECS[t], read_source(spark, source_root, t), layout.job_clean(t), layout.job_errors(t))
        for t in TABLE_ORDER])
    out = layers.load_staging_layer(spark, layout)
    layers.write_parquet(out, layout.meta("load_staging_layer"))
    return spark.read.parquet(layout.meta("load_staging_layer"))


def split_metrics(spark: SparkSession, source_root: str) -> DataFrame:
    """Input, clean and quarantine counts and wall time of each cleaning job."""
    results = layers.run_concurrently([lambda t=t: _run_cleaning(spark, source_root, t) for t in TABLE_ORDER])
    rows = [(r.table, r.input_rows, r.clean_rows, r.error_rows, float(r.elapsed_seconds)) for r in results]
    return spark.createDataFrame(rows, migration.SPLIT_METRICS_SCHEMA)


def migrate_end_to_end(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """The whole migration; returns the reconciliation report read from the written layers.

    The layers become the newest version of ``target``, or else go to a fresh folder.
    """
    at = Target(target.rstrip("/") if target else new_run_dir(spark, "migration"))
    return migration.report_of(spark, upkeep.migrate_into(spark, _locations(source_root), at).layout)


# Reports on a migration: the finished one under ``target`` as it stands now if given, else a new one.

def reconciliation_report(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Per-table counts, ratio, error rate and verdict, plus the analytics total."""
    return upkeep.report_now(spark, _migrated(spark, source_root, "reconcile", target))


def dashboard_series(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Row counts per table and series with each table's verdict, for the dashboard."""
    return reconcile.dashboard_series(upkeep.report_now(spark, _migrated(spark, source_root, "dashboard", target)))


def layer_counts(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Rows of every layer per table after a migration, plus the analytics total."""
    return migration.layer_counts_by_table(upkeep.table_counts(spark, _migrated(spark, source_root, "layers", target)))


def union_table_counts(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """(layer, tbl, rows) for the ten layer tables after a migration."""
    return upkeep.table_counts(spark, _migrated(spark, source_root, "tablecounts", target))


def step_durations(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Measured wall time of each step of one migration run."""
    return spark.read.parquet(_migrated(spark, source_root, "steps", target).layout.meta("step_durations"))


def migrate_rerun(spark: SparkSession, source_root: str) -> DataFrame:
    """Interrupted run restarted, then a full rerun in a new session: counts per layer table."""
    return migration.rerun_counts(spark, _locations(source_root), layers.Layout(new_run_dir(spark, "rerun")))


# Defect planting, sized by the given tables.

# Fraction of rows that receive a planted value in the planting jobs.
PLANT_FRACTION = 0.01


def inject_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Bookings with price set to NULL in exactly 1% of row occurrences (seed 42)."""
    from lodgeline.operators import inject

    b = read_source(spark, source_root, "bookings")
    return inject.inject_values(b, "price", None, int(b.count() * PLANT_FRACTION), seed=42)


def inject_malformed(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers with signup_date overwritten in 1% of occurrences by malformed strings in turn."""
    from lodgeline.operators import inject

    c = read_source(spark, source_root, "customers")
    return inject.inject_malformed(c, "signup_date", inject.BAD_DATES, int(c.count() * PLANT_FRACTION), seed=42)


def load_raw_layer(spark: SparkSession, source_root: str) -> DataFrame:
    """Ingest the sources to landing files, then load them by name into the raw tables."""
    layout = layers.Layout(new_run_dir(spark, "rawload"))
    gates.enforce(layers.ingest_raw(spark, _locations(source_root), layout.landing, migration.DEFAULT_MIN_ROWS), "ingestion")
    out = layers.load_raw_layer(spark, layout)
    layers.write_parquet(out, layout.meta("load_raw_layer"))
    return spark.read.parquet(layout.meta("load_raw_layer"))


def repeated_landing_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Landing files that are second uploads of an earlier file under another name."""
    return audits.repeated_landing_files(read_source(spark, source_root, "booking_landings"))


def booking_key_skew(spark: SparkSession, source_root: str) -> DataFrame:
    """The 20 busiest hotels and customers with their share of all bookings."""
    return audits.booking_key_skew(read_source(spark, source_root, "bookings"))


def landing_lateness(spark: SparkSession, source_root: str) -> DataFrame:
    """Per landing file: delay between its folder day and its arrival, late and re-upload flags."""
    return audits.landing_lateness(read_source(spark, source_root, "booking_landings"))


def currency_variants(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw currency spellings of the bookings source with their canonical form and counts."""
    return audits.currency_variants(read_source(spark, source_root, "bookings"))


def email_anomalies(spark: SparkSession, source_root: str) -> DataFrame:
    """Customer emails that pass the rules but are empty, padded, upper-cased or lack an @."""
    return audits.email_anomalies(read_source(spark, source_root, "customers"))


def booking_revisions(spark: SparkSession, source_root: str) -> DataFrame:
    """Bookings sent in several versions across the source and the landed files, with what changed."""
    return audits.booking_revisions(read_source(spark, source_root, "bookings"),
                                    read_source(spark, source_root, "booking_landings"))
