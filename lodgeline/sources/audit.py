"""Which files of a folder can't be read.

Loads read their files strictly. Only when one fails are its files looked at: a file is damaged if
it doesn't give the rows that its footer promises, again when read alone, though the storage can
deliver its bytes. So sound folders are read once, and storage errors never cost rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.sources.files import literal_path, load_by_name


def _with_data(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, file_path) of every file that isn't empty or hidden."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([literal_path(p) for p in paths])
    return found.select("path", "_metadata.file_path")


def _is_damaged(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        load_by_name(spark, literal_path(path), schema).write.format("noop").mode("overwrite").save()
        return False
    except Exception:
        try:
            spark.read.format("binaryFile").load(literal_path(path)).select(F.length("content")).collect()
        except Exception as error:
            if "ChecksumException" not in str(error):  # bytes that came, but wrong, are damage; others are the storage's fault
                raise
        return True


def damaged_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> list[str]:
    """The files at these paths that can't be decoded into ``schema`` from end to end."""
    rows = spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true").parquet(
        *[literal_path(p) for p in paths])
    promised = rows.groupBy("_metadata.file_path").count()  # reads the footers only
    # The range of the hashes is always in order; asking for it makes Spark decode all columns.
    row = F.xxhash64(*[F.col(f"`{c}`") for c in schema.names])
    given = rows.select(row.alias("_row"), "_metadata.file_path").groupBy("file_path").agg(
        F.count("*").alias("count"), F.min("_row").alias("low"), F.max("_row").alias("high")).filter("low <= high")
    sound = promised.join(given, ["file_path", "count"]).select("file_path")
    suspects = _with_data(spark, paths).join(sound, "file_path", "left_anti").select("path").collect()
    return [row.path for row in suspects if _is_damaged(spark, row.path, schema)]


def sound_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> tuple[list[str], list[str]]:
    """The files at these paths that can be read, and the damaged ones; empty files are in neither."""
    damaged = damaged_files(spark, paths, schema)
    return [row.path for row in _with_data(spark, paths).collect() if row.path not in set(damaged)], damaged


def _plain(path: str) -> str:
    """A path as Spark's file sources give it, without escapes and empty hosts."""
    return unquote(path).replace(":///", ":/")


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """The files of no bytes below a path, hidden ones aside."""
    listed = spark.read.format("parquet").schema("x int").option("recursiveFileLookup", "true").load(literal_path(path)).inputFiles()
    if not listed:
        return []
    names = spark.createDataFrame([(_plain(p),) for p in listed], "path string")
    filled = _with_data(spark, [path]).select("path")
    return [row.path for row in names.join(filled, "path", "left_anti").collect()]
