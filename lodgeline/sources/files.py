"""Parquet scans and sinks.

Parquet is the only storage format. Reads infer the schema from the files unless a
declared schema is given; writes replace their target so reruns are idempotent.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_path(source_root: str, table: str) -> str:
    """Location of a source table under a source root: ``<root>/<table>.parquet``."""
    return f"{source_root.rstrip('/')}/{table}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet file under a path, inferring the schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# For file streams, which by default ignore files a week older than the newest one seen.
ANY_AGE = "36500d"


def read_source(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    return scan_parquet(spark, source_path(source_root, table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at ``path``: a file, also a damaged one, or a folder, also an empty one.

    Storage and login errors are raised; they say nothing about the path.
    """
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_finished(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was committed, not merely begun."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows at an existing path; None for a folder without data files, which has no columns either."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the contents of ``path`` with ``df``; an empty frame still writes its schema."""
    df.write.mode("overwrite").parquet(path)


def write_staging(df: DataFrame, path: str) -> None:
    """Replace a table's clean output."""
    write_parquet(df, path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Replace a table's rejected-row output, also when it is empty."""
    write_parquet(df, path)


def load_by_name(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Load files into a declared schema, matching column names case-insensitively.

    The Parquet reader resolves each file's columns against the declared schema itself
    (``spark.sql.caseSensitive`` is false by default), so files with different column
    orders, cases, extra or missing columns load together in one scan: declared order,
    extras dropped, missing columns NULL. An unreadable file fails the load.
    """
    return spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark's readers take for wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
