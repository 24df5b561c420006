"""Incremental loading and cleaning of landed booking files with Structured Streaming.

The landing folder receives Parquet files over time; every row carries the name of the
file it arrived in (``file_name``) and the arrival instant (``landed_at``). One streaming
query reads the folder with the file source, which remembers in its checkpoint which
paths it has taken and offers new ones in modification-time order. A micro-batch is bounded
by its bytes: a batch has a fixed cost, so many small files mustn't make many batches.

Each micro-batch is handled by :func:`process_landing_batch` inside ``foreachBatch``:

* per file name only the rows of its earliest arrival are taken, and names recorded in
  the load ledger by earlier batches are skipped, so a name is loaded at most once
  whatever the arrival order;
* the batch is written to every requested target under a folder named by the batch id,
  replacing it, so replaying a batch after a failure rewrites the same folder instead of
  appending twice: together with the checkpoint this is exactly-once per file;
* the ledger entry of the batch is written last. Names of earlier batches are summed up in
  tables of 16, 256, ... batches, so a batch opens few ledger folders however many came before.

Targets are plain Parquet folders read back with ``recursiveFileLookup``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.numbers import now_utc
from lodgeline.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, bounded_broadcast, fits_broadcast
from lodgeline.operators.revise import keys_of
from lodgeline.operators.rules import route_flags
from lodgeline.plans.cleaning import clean_frame, error_frame
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.sources.audit import damaged_files, empty_files, sound_files
from lodgeline.sources.files import ANY_AGE, literal_path, load_by_name, path_exists, write_finished, write_parquet
from lodgeline.sources.layers import run_concurrently
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS

LANDING_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + list(BOOKINGS.raw_schema.fields))

RAW_WITH_FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + list(BOOKINGS.raw_schema.fields))

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

LEDGER_SCHEMA = "file_name string, landed_at timestamp, rows_loaded bigint, status string, batch_id bigint"

METRICS_SCHEMA = ("file_name string, landed_at timestamp, input_rows bigint, clean_rows bigint, "
                  "invalid_status_rows bigint, null_price_rows bigint, unrouted_rows bigint")

# Bytes of files per micro-batch: bounds a batch's size and its memory when cached.
MAX_BYTES_PER_TRIGGER = 128 * 1024 * 1024

SPAN = 16  # spans of batches whose loaded names are summed up in the next larger one


@dataclass(frozen=True)
class LandingTargets:
    """Where a landing stream writes; ``None`` skips a target. The ledger is required."""

    ledger: str
    raw: str | None = None
    clean: str | None = None
    errors: str | None = None
    metrics: str | None = None
    enriched: str | None = None
    customers_clean: str | None = None
    hotels_clean: str | None = None
    hotel_broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def read_folder(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything written under ``root`` by any batch (or seed), as one frame."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of the files in the landing folder as a stream; their contents are not read.

    A micro-batch takes ``max_files_per_trigger`` files if given, else ``MAX_BYTES_PER_TRIGGER``.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", ANY_AGE)
            .option(*limit)
            .load(landing_dir).select("path"))


def read_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of landing files."""
    return load_by_name(spark, [literal_path(p) for p in paths], LANDING_SCHEMA) if paths else spark.createDataFrame([], LANDING_SCHEMA)


def spans_before(batch_id: int) -> list[tuple[int, int]]:
    """The batches before this one as (first, number) spans of 1, 16, 256, ... batches, at most 15 of each."""
    width = 1
    while width * SPAN <= batch_id:
        width *= SPAN
    spans, first = [], 0
    while width:
        while first + width <= batch_id:
            spans.append((first, width))
            first += width
        width //= SPAN
    return spans


def loaded_names(spark: SparkSession, ledger: str, spans: list[tuple[int, int]]) -> DataFrame:
    """The file names that the batches of these spans loaded.

    A span of several batches has a table of its own beside the ledger, made from the spans within it
    when it is first needed. All its batches are committed by then, so it never changes.
    """
    folders = []
    for first, width in spans:
        folder = batch_folder(ledger if width == 1 else f"{ledger}-spans/{width}", first)
        if width > 1 and not write_finished(spark, folder):
            within = [(at, width // SPAN) for at in range(first, first + width, width // SPAN)]
            write_parquet(loaded_names(spark, ledger, within).coalesce(SPAN), folder)
        if width > 1 or path_exists(spark, folder):
            folders.append(folder)
    return spark.read.schema("file_name string").parquet(*folders) if folders else spark.createDataFrame([], "file_name string")


def first_arrivals(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of the batch that belong to the earliest arrival of a file name not yet loaded."""
    arrivals = batch.groupBy("file_name").agg(F.min("landed_at").alias("_first"))
    small = F.broadcast if fits_broadcast(arrivals) else lambda df: df
    # The loaded names only grow, so they are sifted where they lie; the few arrivals travel.
    again = loaded.join(small(arrivals.select("file_name")), "file_name", "left_semi").distinct()
    new = arrivals.join(again, "file_name", "left_anti")
    return batch.join(small(new), "file_name").filter(F.col("landed_at") == F.col("_first")).drop("_first")


def booked_customers(customers: DataFrame, rows: DataFrame) -> DataFrame:
    """The customers that the rows of a batch refer to.

    Customers grow with every load and a batch does not, so the others are left out before anything is shuffled.
    """
    return customers.join(bounded_broadcast(keys_of(rows, "customer_id")), "customer_id", "left_semi")


def split_counts_per_file(rows: DataFrame) -> DataFrame:
    """Per landing file: rows in, clean, rejected by reason and unrouted."""
    is_clean, reasons = route_flags(BOOKINGS.rules, BOOKINGS.mode)
    flagged = rows.select("file_name", "landed_at", is_clean.alias("_c"), reasons.alias("_r"))
    return flagged.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("_c").alias("clean_rows"),
        F.count_if(F.array_contains("_r", "invalid_status")).alias("invalid_status_rows"),
        F.count_if(F.array_contains("_r", "null_price")).alias("null_price_rows"),
        F.count_if(~F.col("_c") & (F.size("_r") == 0)).alias("unrouted_rows"),
    ).select("file_name", "landed_at", *[F.col(c).cast("bigint") for c in (
        "input_rows", "clean_rows", "invalid_status_rows", "null_price_rows", "unrouted_rows")])


def process_landing_batch(batch: DataFrame, batch_id: int, targets: LandingTargets,
                          broadcast_hotels: bool = True) -> None:
    """Load one micro-batch into every target; see the module docstring."""
    spark = batch.sparkSession
    run_ts = now_utc()
    rows = first_arrivals(batch, loaded_names(spark, targets.ledger, spans_before(batch_id))).persist()
    try:
        raw_cols = [F.col("file_name")] + [F.col(f.name) for f in BOOKINGS.raw_schema.fields]
        outputs = []
        if targets.raw:
            outputs.append((rows.select(*raw_cols), targets.raw))
        if targets.clean:
            outputs.append((clean_frame(rows, with_file(BOOKINGS)), targets.clean))
        if targets.errors:
            outputs.append((error_frame(rows.select(*raw_cols), with_file(BOOKINGS, errors=True), run_ts),
                            targets.errors))
        if targets.metrics:
            outputs.append((split_counts_per_file(rows), targets.metrics))
        if targets.enriched:
            customers = spark.read.schema(CUSTOMERS.clean_schema).parquet(targets.customers_clean)
            hotels = spark.read.schema(HOTELS.clean_schema).parquet(targets.hotels_clean)
            outputs.append((enrich_bookings(clean_frame(rows, with_file(BOOKINGS)), booked_customers(customers, rows), hotels,
                                            extra_columns=("file_name",), broadcast_hotels=broadcast_hotels),
                            targets.enriched))
        # The targets are independent and read the same cached rows: write them side by side.
        run_concurrently([lambda df=df, root=root: write_parquet(df, batch_folder(root, batch_id))
                          for df, root in outputs])
        ledger_rows = rows.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                                    F.count(F.lit(1)).alias("rows_loaded")).select(
            "file_name", "landed_at", F.col("rows_loaded").cast("bigint"), F.lit("LOADED").alias("status"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        # The ledger entry goes last: a batch is only recorded once all its outputs exist.
        write_parquet(ledger_rows, batch_folder(targets.ledger, batch_id))
    finally:
        rows.unpersist()


def with_file(spec, errors: bool = False):
    """The bookings spec with ``file_name`` carried in front of the outputs."""
    from dataclasses import replace

    if errors:
        return replace(spec, raw_schema=RAW_WITH_FILE_SCHEMA)
    return replace(spec, clean_projection=lambda: [F.col("file_name")] + spec.clean_projection())


def run_landing_stream(spark: SparkSession, landing_dir: str, checkpoint: str, targets: LandingTargets,
                       max_files_per_trigger: int | None = None) -> int:
    """Process every file available now, in micro-batches, then stop; returns batches run.

    Restarting with the same checkpoint and targets resumes after the last committed
    batch; files already taken are never offered again.
    """
    broadcast_hotels = True
    if targets.enriched:
        hotels = spark.read.schema(HOTELS.clean_schema).parquet(targets.hotels_clean)
        broadcast_hotels = fits_broadcast(hotels, targets.hotel_broadcast_max_bytes)
    batches = []

    def handle(df: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in df.collect()]  # those of one batch
        try:
            process_landing_batch(read_landed(spark, paths), batch_id, targets, broadcast_hotels)
        except Exception:
            # A damaged file is left out whole; any other failure fails the batch, which a restart repeats.
            sound, damaged = sound_files(spark, paths, LANDING_SCHEMA)
            if not damaged:
                raise
            process_landing_batch(read_landed(spark, sound), batch_id, targets, broadcast_hotels)
        batches.append(batch_id)

    query = (landing_stream(spark, landing_dir, max_files_per_trigger).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return len(batches)


def load_incremental(spark: SparkSession, base: DataFrame | None, landing_dir: str, raw_root: str, checkpoint: str,
                     ledger: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed files to a raw bookings table that starts as ``base``.

    ``base`` rows (file_name NULL) are written once, when the table does not exist yet.
    Returns the whole raw table afterwards.
    """
    seed = f"{raw_root}/seed"
    if base is not None and not write_finished(spark, seed):
        write_parquet(base.select(F.lit(None).cast("string").alias("file_name"),
                                  *[F.col(f.name).cast(f.dataType) for f in BOOKINGS.raw_schema.fields]), seed)
    run_landing_stream(spark, landing_dir, checkpoint, LandingTargets(ledger=ledger, raw=raw_root),
                       max_files_per_trigger)
    return read_folder(spark, raw_root, RAW_WITH_FILE_SCHEMA)


def load_audit(spark: SparkSession, ledger: str, landing_dir: str | None = None) -> DataFrame:
    """Per landing file name: earliest arrival, rows loaded and status.

    Loaded files come from the ledger. With ``landing_dir`` the folder's unreadable files
    are added as SKIPPED with 0 rows (named by their path under the landing folder).
    """
    loaded = read_folder(spark, ledger, LEDGER_SCHEMA).select("file_name", "landed_at", "rows_loaded", "status")
    if landing_dir is None:
        return loaded
    bad = empty_files(spark, landing_dir) + damaged_files(spark, [landing_dir], LANDING_SCHEMA)
    folder = landing_dir.split(":", 1)[-1].strip("/") + "/"
    rows = [(path.split(folder, 1)[-1], None, 0, "SKIPPED") for path in bad]
    return loaded.unionByName(spark.createDataFrame(rows, loaded.schema))
