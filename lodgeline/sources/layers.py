"""Layer tables: RAW, STAGING, QUARANTINE and ANALYTICS under one target root.

A :class:`Layout` names every location of a migration, so jobs never hard-code paths.
Declared tables are external Parquet tables bound to those locations, which survive
new sessions and are replaced by writing their location.
"""

from __future__ import annotations


from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.operators.multiset import content_fingerprint
from lodgeline.operators.profile import union_table_counts
from lodgeline.session import new_run_dir, unique_suffix
from lodgeline.sources.audit import damaged_files, empty_files, sound_files
from lodgeline.sources.files import ANY_AGE, literal_path, load_by_name, path_exists, read_if_any, write_finished, write_parquet
from lodgeline.tables import ENRICHED_SCHEMA, SPECS, TABLE_ORDER

LAYERS = ("raw", "staging", "quarantine", "analytics")


class DamagedTableError(RuntimeError):
    """A written table holds a file that can't be decoded."""


@dataclass(frozen=True)
class Layout:
    """Locations of one migration target."""

    root: str

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def job_clean(self, table: str) -> str:
        return f"{self.root}/jobs/{table}/clean"

    def job_errors(self, table: str) -> str:
        return f"{self.root}/jobs/{table}/errors"

    def staging(self, table: str) -> str:
        return f"{self.root}/staging/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{SPECS[table].error_table}"

    def analytics(self) -> str:
        return f"{self.root}/analytics/bookings_enriched"

    def meta(self, name: str) -> str:
        return f"{self.root}/meta/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


@dataclass(frozen=True)
class DeclaredTable:
    layer: str
    table_name: str
    schema: T.StructType
    location: str
    not_null: tuple[str, ...] = ()


def declared_tables(layout: Layout, raw_schemas: Mapping[str, T.StructType] | None = None) -> list[DeclaredTable]:
    """The ten tables of the four layers, in catalog order.

    RAW tables take the sources' own columns and types when ``raw_schemas`` gives them.
    """
    raw_schemas = raw_schemas or {}
    out = [DeclaredTable("raw", t, raw_schemas.get(t, SPECS[t].raw_schema), layout.raw(t)) for t in TABLE_ORDER]
    out += [DeclaredTable("staging", t, SPECS[t].clean_schema, layout.staging(t), SPECS[t].not_null)
            for t in TABLE_ORDER]
    out += [DeclaredTable("quarantine", SPECS[t].error_table, SPECS[t].error_schema, layout.quarantine(t))
            for t in TABLE_ORDER]
    out.append(DeclaredTable("analytics", "bookings_enriched", ENRICHED_SCHEMA, layout.analytics()))
    return out


def _ddl(schema: T.StructType, not_null: tuple[str, ...]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{' NOT NULL' if f.name in not_null else ''}"
                     for f in schema.fields)


def _create_databases(spark: SparkSession, layout: Layout, database_prefix: str) -> None:
    for layer in LAYERS:
        _create_database(spark, f"{database_prefix}{layer}", f"{layout.root}/_catalog/{database_prefix}{layer}.db")


def _create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def declare_layers(spark: SparkSession, layout: Layout, database_prefix: str = "",
                   raw_schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Create the layer databases if absent and (re)create their ten tables empty.

    Returns the resulting catalog: (layer, table_name, position, column_name, data_type,
    nullable). Column names and types come from the catalog; nullability is the declared
    constraint, because Parquet tables do not keep NOT NULL (the not-null gate enforces it).
    """
    rows = []
    _create_databases(spark, layout, database_prefix)
    tables = declared_tables(layout, raw_schemas)
    # Empty each location first (the ten writes run side by side), then bind the tables.
    run_concurrently([lambda d=d: write_parquet(spark.createDataFrame([], d.schema), d.location) for d in tables],
                     max_workers=10)
    for dt_ in tables:
        name = f"`{database_prefix}{dt_.layer}`.`{dt_.table_name}`"
        if spark.catalog.tableExists(name):
            _show(spark, name, None)
        spark.sql(f"CREATE TABLE {name} ({_ddl(dt_.schema, dt_.not_null)}) USING parquet LOCATION '{dt_.location}'")
        for pos, col in enumerate(spark.catalog.listColumns(f"{database_prefix}{dt_.layer}.{dt_.table_name}"), 1):
            rows.append((dt_.layer, dt_.table_name, pos, col.name, col.dataType, col.name not in dt_.not_null))
    return spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, data_type string, nullable boolean")


def publish_table(spark: SparkSession, df: DataFrame, path: str, table_name: str | None = None) -> int:
    """Replace a published table with a query result, so reruns leave one copy; returns its rows.

    Data is written to an explicit location; when ``table_name`` is given an external
    table is (re)bound to it, which works across sessions unlike managed replacement.
    The row count is observed during the write, not by a second scan.
    """
    obs = Observation("publish" + unique_suffix())
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    if table_name:
        bind_table(spark, table_name, path)
    return int(obs.get.get("n", 0))


def bind_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Let an external table of this name read the Parquet files at ``path``, whatever it read before."""
    if spark.catalog.tableExists(table_name):
        # Dropping an external table leaves its data alone; a managed one would lose it.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} is a managed table and can't be bound to {path}")
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{path}'")


def _shown_by(spark: SparkSession, name: str) -> str | None:
    """The query whose rows a name shows now, None if there is no such name."""
    if not spark.catalog.tableExists(name):
        return None
    facts = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if facts["Type"] == "MANAGED":
        raise ValueError(f"{name} is a managed table, which would lose its rows")
    return facts.get("View Text") or f"SELECT * FROM parquet.`{facts['Location']}`"


def _show(spark: SparkSession, name: str, query: str | None) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")  # leaves its data alone
    spark.sql(f"DROP VIEW IF EXISTS {name}" if query is None else f"CREATE OR REPLACE VIEW {name} AS {query}")


def switch_names(spark: SparkSession, databases: Mapping[str, str], queries: Mapping[str, str],
                 then: Callable[[], None] = lambda: None) -> None:
    """Let every name show the rows of its query, and do what follows; if anything fails, no name changes.

    ``databases`` are created at their locations if absent. Each name switches without a gap in which
    it would be missing, unless it was a table so far.
    """
    for database, location in databases.items():
        _create_database(spark, database, location)
    before = {name: _shown_by(spark, name) for name in queries}
    try:
        for name, query in queries.items():
            _show(spark, name, query)
        then()
    except BaseException:
        for name, query in before.items():
            _show(spark, name, query)
        raise


def bind_layers(spark: SparkSession, layout: Layout, database_prefix: str = "") -> None:
    """Let the ten names ``<prefix><layer>.<table>`` show what is written under ``layout``, all of them or none."""
    _create_databases(spark, layout, database_prefix)
    switch_names(spark, {}, {f"`{database_prefix}{t.layer}`.`{t.table_name}`": f"SELECT * FROM parquet.`{t.location}`"
                             for t in declared_tables(layout)})


INGEST_SCHEMA = "table_name string, rows_ingested bigint, min_rows bigint, passed boolean, reason string"


def ingest_raw(spark: SparkSession, sources: Mapping[str, str], target: Callable[[str], str],
               min_rows: Mapping[str, int], order=TABLE_ORDER) -> DataFrame:
    """Gate each source (exists, non-empty, at least its minimum rows) and copy it unchanged.

    Tables are processed in ``order``; the first failing table stops the rest, which get
    no row. A passing table is copied with the same columns, types and every row into
    ``target(table)``, replacing what was there, so a rerun leaves RAW as one run does; a
    later ``load_raw_layer`` from there then starts the raw table anew.
    The row counts read only Parquet footers; the copies of passing tables run concurrently.
    """
    rows, passing = [], []
    for t in order:
        path, minimum = sources[t], int(min_rows[t])
        if not path_exists(spark, path):
            rows.append((t, None, minimum, False, "missing"))
            break
        found = read_if_any(spark, path)
        n = found.count() if found else 0
        reason = "empty" if n == 0 else "too_few" if n < minimum else "ok"
        rows.append((t, n, minimum, reason == "ok", reason))
        if reason != "ok":
            break
        passing.append(t)

    def copy(t: str) -> None:
        source = spark.read.parquet(sources[t])
        # Files already landed with these rows stay as they are, so that no later load takes them for new ones.
        if not (write_finished(spark, target(t)) and content_fingerprint(source).first()
                == content_fingerprint(spark.read.parquet(target(t))).first()):
            if path_exists(spark, target(t)):
                # Noted first: if the copy then fails, the next load still doesn't mix old rows with new ones.
                spark.range(1).write.mode("append").parquet(_replacements(target(t)))
            write_parquet(source, target(t))

    run_concurrently([lambda t=t: copy(t) for t in passing])
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def _replacements(path: str) -> str:
    """Where it is noted how often the files at ``path`` were replaced, one row each time."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_replaced/{name}"


def load_tolerant(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Load every sound Parquet file of a folder by name into ``schema``; see ``copy_sound_files``.

    The rows are kept in a fresh run folder, so that the result doesn't change with the files.
    """
    path = new_run_dir(spark, "tolerant-load")
    copy_sound_files(spark, folder, schema, path)
    return spark.read.schema(schema).parquet(path)


def copy_sound_files(spark: SparkSession, folder: str, schema: T.StructType, target: str) -> tuple[int, int]:
    """Write the rows of every sound Parquet file of a folder to ``target``, by name; returns rows and files left out.

    Hidden files (``_SUCCESS``, ``.crc``) are never data. Empty files and those that are damaged anywhere
    are left out whole; storage errors fail the load instead of costing rows. Nothing is read twice
    unless a file is damaged.
    """
    def write(paths: str | list[str]) -> int:
        rows = load_by_name(spark, paths, schema) if paths else spark.createDataFrame([], schema)
        obs = Observation("load" + unique_suffix())
        write_parquet(rows.observe(obs, F.count(F.lit(1)).alias("n")), target)
        return int(obs.get.get("n", 0))

    skipped = len(empty_files(spark, folder))
    try:
        return write(literal_path(folder)), skipped
    except Exception:
        sound, damaged = sound_files(spark, [folder], schema)
        if not damaged:
            raise
        return write([literal_path(path) for path in sound]), skipped + len(damaged)


def load_staging_layer(spark: SparkSession, layout: Layout, job_clean: Callable[[str], str] | None = None,
                       job_errors: Callable[[str], str] | None = None) -> DataFrame:
    """Load the cleaning jobs' outputs into the six staging and quarantine tables.

    Each target is replaced. Returns (layer, table_name, rows_loaded, files_skipped), with
    rows counted while writing; skipped are the empty and damaged files.
    """
    job_clean = job_clean or layout.job_clean
    job_errors = job_errors or layout.job_errors
    targets = []
    for layer, target, source, schema_of in (
            ("staging", layout.staging, job_clean, lambda t: SPECS[t].clean_schema),
            ("quarantine", layout.quarantine, job_errors, lambda t: SPECS[t].error_schema)):
        for t in TABLE_ORDER:
            name = t if layer == "staging" else SPECS[t].error_table
            targets.append((layer, name, source(t), target(t), schema_of(t)))

    def load(item):
        layer, name, source, target, schema = item
        return layer, name, *copy_sound_files(spark, source, schema, target)

    rows = run_concurrently([lambda item=item: load(item) for item in targets])
    return spark.createDataFrame(rows, "layer string, table_name string, rows_loaded bigint, files_skipped bigint")


def settle_written_tables(spark: SparkSession, layout: Layout) -> DataFrame:
    """Load step for cleaning outputs written in place into the staging and quarantine tables.

    When the cleaning jobs write straight into the table locations, loading needs no copy: their rows are
    counted from the footers in one job. Empty files are counted as skipped. A damaged file raises
    ``DamagedTableError``: its rows are in the source still, so the table has to be cleaned again rather
    than cut down. Returns (layer, table_name, rows_loaded, files_skipped).
    """
    tables = {(t.layer, t.table_name): t for t in declared_tables(layout) if t.layer in ("staging", "quarantine")}
    try:
        counts = union_table_counts({key: load_by_name(spark, t.location, t.schema) for key, t in tables.items()}).collect()
    except Exception as error:
        damaged = [path for t in tables.values() for path in damaged_files(spark, [t.location], t.schema)]
        if not damaged:
            raise
        raise DamagedTableError(f"can't decode {', '.join(sorted(damaged))}") from error
    out = [(row.layer, row.tbl, row.rows, len(empty_files(spark, tables[row.layer, row.tbl].location))) for row in counts]
    return spark.createDataFrame(out, "layer string, table_name string, rows_loaded bigint, files_skipped bigint")


def run_concurrently(tasks, max_workers: int = 6) -> list:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Results come back in task order; the first exception is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def load_raw_layer(spark: SparkSession, layout: Layout, tables=TABLE_ORDER) -> DataFrame:
    """Load the landed files of each table into its raw table, each file exactly once.

    A file-source stream per table (``availableNow``) reads the landing folder with the
    declared schema, which matches columns by name ignoring case, and appends through the
    Parquet file sink, whose commit log makes every file count once. Its checkpoint
    remembers the files taken, so a rerun adds nothing. An unreadable file fails the load.
    Files may leave the landing folder once they are loaded. Only when ``ingest_raw`` has replaced
    them with another state of the source, the raw table is emptied and loaded from the start.
    Returns (table_name, rows_loaded, rows_total).
    """
    rows = []
    for t in tables:
        target, checkpoint = layout.raw(t), layout.checkpoint(f"raw-{t}")
        if path_exists(spark, _replacements(layout.landing(t))):
            checkpoint += f"-{spark.read.parquet(_replacements(layout.landing(t))).count()}"
            if not path_exists(spark, checkpoint):
                write_parquet(spark.createDataFrame([], SPECS[t].raw_schema), target)
        before = spark.read.parquet(target).count() if path_exists(spark, target) else 0
        query = (spark.readStream.schema(SPECS[t].raw_schema).option("maxFileAge", ANY_AGE).parquet(layout.landing(t))
                 .writeStream.format("parquet").option("path", target)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        total = spark.read.parquet(target).count()
        rows.append((t, total - before, total))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_total bigint")
