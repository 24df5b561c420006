"""Join helpers with explicit, checked broadcast decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension, in bytes of column data, that is broadcast to every task. Hotels are
# a fixed dimension of tens of thousands of rows; anything larger is joined by shuffle.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    return F.lit(8)


def data_bytes(df: DataFrame) -> int:
    """Bytes of column data in ``df`` (strings by their UTF-8 length): one distributed aggregate."""
    if not df.schema.fields:
        return 0
    row = None
    for f in df.schema.fields:
        row = _value_bytes(f) if row is None else row + _value_bytes(f)
    return int(df.agg(F.coalesce(F.sum(row), F.lit(0)).alias("b")).first()["b"])


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """Proves that ``df`` holds at most ``max_bytes`` of data."""
    return max_bytes > 0 and data_bytes(df) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small; else leave it to the planner.

    Without the hint Spark still broadcasts when its own size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans from measured
    shuffle sizes, splitting skewed partitions of a sort-merge join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
