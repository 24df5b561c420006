"""Targets after their first migration: migrate again, bring them up to date, compare their states."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.numbers import now_utc
from lodgeline.operators.joins import bounded_broadcast
from lodgeline.operators.multiset import multiset_changes
from lodgeline.operators.profile import union_table_counts
from lodgeline.operators.revise import changed_keys, keys_of, without_keys
from lodgeline.plans import audits, migration, reconcile
from lodgeline.plans.cleaning import check_required_columns, clean_frame, error_frame
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.sources.files import write_parquet
from lodgeline.sources.layers import Layout, run_concurrently
from lodgeline.sources.versions import Table, Target, Version, table_schemas, written_folders
from lodgeline.streaming import landing
from lodgeline.tables import BOOKINGS, SPECS

BOOKINGS_TABLES = (("raw", "bookings"), ("staging", "bookings"), ("quarantine", "bookings_errors"))
ANALYTICS = ("analytics", "bookings_enriched")


def migrate_into(spark: SparkSession, sources: Mapping[str, str], target: Target, database_prefix: str | None = None,
                 **options) -> migration.MigrationRun:
    """Migrate into a target that may hold an earlier migration, and make the result its newest version.

    ``options`` are those of ``migration.migrate``. A run that fails, at a gate or otherwise, leaves the
    target and the names ``<database_prefix><layer>.<table>`` as they were.
    """
    run = migration.migrate(spark, sources, target.new_layout(), **options)
    if run.completed:
        target.publish(spark, run.layout, database_prefix=database_prefix)
    return run


def table_counts(spark: SparkSession, version: Version) -> DataFrame:
    """(layer, tbl, rows) of the ten tables as they stand."""
    return union_table_counts(version.tables(spark))


def report_now(spark: SparkSession, version: Version) -> DataFrame:
    """The reconciliation report over the tables as they stand; reads nothing else and changes nothing."""
    return _report(table_counts(spark, version))


def _report(counts: DataFrame) -> DataFrame:
    return reconcile.reconciliation_report(migration.split_counts_from_layers(counts),
                                           counts.filter(F.col("layer") == "analytics").select("rows"))


def version_changes(spark: SparkSession, before: Version, after: Version) -> DataFrame:
    """Per layer and table the rows of both versions and how many were removed and added.

    Rejection times aren't compared. A quarantine table goes by the name of its source. Folders that both
    versions share are only counted.
    """
    out = None
    for layer, name in before.folders:
        def rows(folders: list[str]) -> DataFrame:
            schema = table_schemas()[layer, name]
            found = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
            return found.drop("error_timestamp")

        old, new = before.folders[layer, name], after.folders[layer, name]
        shared = rows([path for path in old if path in new]).agg(F.count("*").alias("_shared"))
        changes = multiset_changes(rows([path for path in old if path not in new]), rows([path for path in new if path not in old]))
        row = changes.crossJoin(shared).select(
            F.lit(layer).alias("layer"), F.lit(name.removesuffix("_errors")).alias("table_name"),
            *[(F.col(c) + F.col("_shared")).alias(c) for c in ("rows_first", "rows_second")], "rows_removed", "rows_added")
        out = row if out is None else out.unionByName(row)
    return out


def _landing_store(target: Target) -> landing.LandingTargets:
    """Where a target keeps the rows of landed files, a folder per batch, and the list of files."""
    return landing.LandingTargets(ledger=f"{target.root}/landed/ledger", raw=f"{target.root}/landed/bookings")


def _ledger(spark: SparkSession, target: Target) -> DataFrame:
    return landing.read_folder(spark, _landing_store(target).ledger, landing.LEDGER_SCHEMA)


def _landed(spark: SparkSession, target: Target, landing_dir: str | None) -> list[str]:
    """The folders with the rows of all files taken from a landing folder so far, each file name once."""
    if landing_dir:
        landing.run_landing_stream(spark, landing_dir, f"{target.root}/landed/_checkpoint", _landing_store(target))
    batches = _ledger(spark, target).select("batch_id").distinct().orderBy("batch_id").collect()
    return [landing.batch_folder(_landing_store(target).raw, row.batch_id) for row in batches]


def _touched(df: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """df with the flag ``_touched``: its customer or its hotel has changed."""
    for table, changed in keys.items():
        df = df.join(bounded_broadcast(changed.withColumn(f"_{table}", F.lit(True))), SPECS[table].key, "left")
    flags = [F.col(f"_{table}") for table in keys]
    return df.withColumn("_touched", F.coalesce(*flags, F.lit(False))).drop(*[f"_{table}" for table in keys])


def refresh(spark: SparkSession, target: Target, changes: Mapping[str, DataFrame], landing_dir: str | None = None,
            database_prefix: str | None = None) -> Version:
    """Bring a migrated target up to date with landed booking files and changed hotels and customers.

    ``changes`` holds new rows of ``hotels`` and ``customers``; those of a key replace all rows that it had.
    Only what is new is cleaned, and only bookings that are new or whose customer or hotel changed are joined
    again. Every table ends as a migration of the updated sources would leave it. With nothing new, the target
    stays as it is. Files taken by a run that failed afterwards are part of the next one.
    """
    before = target.current(spark)
    if before is None:
        raise ValueError(f"nothing has been migrated to {target.root} yet")
    layout, run_ts = target.new_layout(), now_utc()
    folders: dict[Table, tuple[str, ...]] = dict(before.folders)
    keys: dict[str, DataFrame] = {}
    for table, rows in changes.items():
        spec = SPECS[table]
        check_required_columns(rows, spec)
        raw = before.read(spark, "raw", table)
        write_parquet(changed_keys(raw, rows, spec.key), layout.meta(f"changed_{table}"))
        changed = spark.read.parquet(layout.meta(f"changed_{table}"))
        if changed.isEmpty():
            continue
        keys[table] = changed
        rows = rows.join(bounded_broadcast(changed), spec.key, "left_semi")
        for at, path, new in ((("raw", table), layout.raw(table), rows.select(raw.columns)),
                              (("staging", table), layout.staging(table), clean_frame(rows, spec)),
                              (("quarantine", spec.error_table), layout.quarantine(table), error_frame(rows, spec, run_ts))):
            write_parquet(without_keys(before.read(spark, *at), changed, spec.key).unionByName(new), path)
            folders[at] = (path,)

    known = set(map(posixpath.basename, before.folders["raw", "bookings"]))  # a batch keeps its name wherever it lies
    landed = tuple(path for path in _landed(spark, target, landing_dir) if posixpath.basename(path) not in known)
    if not keys and not landed:
        return before
    bookings = None
    if landed:
        # Every row keeps the name of its file, so that the file can be taken out again.
        rows = spark.read.schema(landing.RAW_WITH_FILE_SCHEMA).parquet(*landed)
        write_parquet(clean_frame(rows, landing.with_file(BOOKINGS)), layout.staging("bookings"))
        write_parquet(error_frame(rows, landing.with_file(BOOKINGS, errors=True), run_ts), layout.quarantine("bookings"))
        for at, more in zip(BOOKINGS_TABLES, (landed, (layout.staging("bookings"),), (layout.quarantine("bookings"),))):
            folders[at] += more
        bookings = spark.read.schema(_with_file_name(BOOKINGS.clean_schema)).parquet(layout.staging("bookings"))

    after = Version(before.number + 1, layout, folders)
    if keys:
        again = _touched(before.read(spark, "staging", "bookings"), keys).filter("_touched").select(BOOKINGS.clean_schema.names)
        bookings = again if bookings is None else again.unionByName(bookings.drop("file_name"))
    joined = enrich_bookings(bookings, after.read(spark, "staging", "customers"), after.read(spark, "staging", "hotels"),
                             extra_columns=() if keys else ("file_name",))
    if keys:
        enriched = before.read(spark, *ANALYTICS)
        joined = joined.unionByName(_touched(enriched, keys).filter("not _touched").select(enriched.columns))
        folders[ANALYTICS] = (layout.analytics(),)
    else:
        folders[ANALYTICS] += (layout.analytics(),)
    write_parquet(joined, layout.analytics())
    return _finish(spark, target, after, database_prefix)


def _finish(spark: SparkSession, target: Target, version: Version, database_prefix: str | None) -> Version:
    """Write the verdicts over the updated tables and publish them."""
    write_parquet(table_counts(spark, version), version.layout.meta("layer_counts"))
    counts = spark.read.parquet(version.layout.meta("layer_counts"))
    write_parquet(_report(counts), version.layout.meta("reconciliation_report"))
    return target.publish(spark, version.layout, version.folders, database_prefix)


def _with_file_name(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType()), *schema.fields])


def _landed_folders(spark: SparkSession, version: Version, table: Table) -> list[str] | None:
    """The folders with a table's rows of landed files, None if they don't all tell the file of a row.

    The first migration's own folder has no such rows. A table that was joined again for changed keys
    was written as one, without the names.
    """
    first = Layout(version.folders["raw", "bookings"][0].removesuffix("/raw/bookings"))
    folders = [path for path in version.folders[table] if path not in written_folders(first)[table]]
    return folders if all("file_name" in spark.read.parquet(path).columns for path in folders) else None


def landed_rows(spark: SparkSession, target: Target, version: Version) -> DataFrame:
    """The rows of all landed files in a version, with file_name, landed_at and batch."""
    folders = [path for path in version.folders["raw", "bookings"] if posixpath.basename(path).startswith("batch-")]
    if not folders:
        return spark.createDataFrame([], landing.LANDING_SCHEMA).withColumn("batch_id", F.lit(0).cast("bigint"))
    files = _ledger(spark, target).select("file_name", "landed_at", "batch_id")
    return spark.read.schema(landing.RAW_WITH_FILE_SCHEMA).parquet(*folders).join(bounded_broadcast(files), "file_name")


def unload(spark: SparkSession, target: Target, files: DataFrame | None = None, database_prefix: str | None = None) -> Version:
    """Take landed files back out of a target, down to the analytics table.

    ``files`` has their names as file_name; by default they are all second uploads of an earlier file. Equal rows
    from elsewhere stay. Rows leave a table by the name of their file; where it isn't known, the bookings of these
    files are cleaned and joined again. The files count as taken, so later runs don't bring them back.
    """
    before = target.current(spark)
    if before is None:
        raise ValueError(f"nothing has been migrated to {target.root} yet")
    rows = landed_rows(spark, target, before)
    layout, run_ts = target.new_layout(), now_utc()
    names = (audits.repeated_landing_files(rows.drop("batch_id")) if files is None else files).select("file_name").distinct()
    write_parquet(names, layout.meta("unloaded_files"))  # found once, used for every table and batch
    names = spark.read.parquet(layout.meta("unloaded_files"))
    write_parquet(rows.join(bounded_broadcast(names), "file_name", "left_semi"), layout.meta("unloaded"))
    gone = spark.read.parquet(layout.meta("unloaded"))
    batches = [row.batch_id for row in gone.select("batch_id").distinct().collect()]
    if not batches:
        return before

    folders: dict[Table, tuple[str, ...]] = dict(before.folders)
    raw = {posixpath.basename(path): path for path in folders["raw", "bookings"]}

    def rewrite(batch: int) -> None:
        path = landing.batch_folder(layout.raw("bookings"), batch)
        left = spark.read.schema(landing.RAW_WITH_FILE_SCHEMA).parquet(raw[posixpath.basename(path)])
        write_parquet(without_keys(left, names, "file_name"), path)
        raw[posixpath.basename(path)] = path

    run_concurrently([lambda batch=batch: rewrite(batch) for batch in batches])
    folders["raw", "bookings"] = tuple(raw.values())
    after = Version(before.number + 1, layout, folders)

    unnamed = {}
    for at, path in ((("staging", "bookings"), layout.staging("bookings")),
                     (("quarantine", "bookings_errors"), layout.quarantine("bookings")), (ANALYTICS, layout.analytics())):
        landed = _landed_folders(spark, before, at)
        if landed is None:
            unnamed[at] = path
        elif landed:
            left = spark.read.schema(_with_file_name(table_schemas()[at])).parquet(*landed)
            write_parquet(without_keys(left, names, "file_name"), path)
            folders[at] = (*[folder for folder in folders[at] if folder not in landed], path)
    if unnamed:
        keys = keys_of(gone, "booking_id")
        again = after.read(spark, "raw", "bookings").join(bounded_broadcast(keys), "booking_id", "left_semi")
        clean = clean_frame(again, BOOKINGS)
        new = {("staging", "bookings"): lambda: clean,
               ("quarantine", "bookings_errors"): lambda: error_frame(again, BOOKINGS, run_ts),
               ANALYTICS: lambda: enrich_bookings(clean, after.read(spark, "staging", "customers"), after.read(spark, "staging", "hotels"))}
        for at, path in unnamed.items():
            write_parquet(without_keys(before.read(spark, *at), keys, "booking_id").unionByName(new[at]()), path)
            folders[at] = (path,)
    return _finish(spark, target, after, database_prefix)
