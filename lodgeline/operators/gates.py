"""Quality gates as DataFrames: each gate yields rows, enforcing is a separate step.

Count-based gates take a *split counts* frame with one row per table and columns
``table_name, source_rows, staging_rows, error_rows``. Ratios are compared unrounded and a
zero source fails, so an empty table can never pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.numbers import ratio_or_null

# Thresholds of the migration: retention of at least 90% and at most 10% error records.
DEFAULT_MIN_RATIO = 0.90
DEFAULT_MAX_ERROR_RATE = 0.10


class GateFailed(Exception):
    """A blocking gate failed; nothing after it ran."""


def _lookup(mapping: Mapping[str, object], key: Column, cast: str) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return (expr if expr is not None else F.lit(None)).cast(cast)


def gate_source_exists(spark: SparkSession, locations: Mapping[str, str], exists) -> DataFrame:
    """(table_name, location, passed): whether data can be opened at each location.

    ``exists`` is a function ``(path) -> bool``; a missing source is a failed row, not an error.
    """
    rows = [(t, loc, bool(exists(loc))) for t, loc in locations.items()]
    return spark.createDataFrame(rows, "table_name string, location string, passed boolean")


def gate_min_rows(observed: DataFrame, thresholds: Mapping[str, int]) -> DataFrame:
    """(table_name, observed, threshold, passed, reason) from a frame of (table_name, observed)."""
    thr = _lookup(thresholds, F.col("table_name"), "bigint")
    obs = F.col("observed").cast("bigint")
    reason = F.when(obs.isNull(), F.lit("missing")).when(obs == 0, F.lit("empty")).when(obs < F.col("threshold"), F.lit("too_few")).otherwise(F.lit("ok"))
    return (observed.select("table_name", obs.alias("observed"), thr.alias("threshold"))
            .select("table_name", "observed", "threshold",
                    F.coalesce((obs > 0) & (obs >= F.col("threshold")), F.lit(False)).alias("passed"),
                    reason.alias("reason")))


def missing_required(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def gate_required_columns(spark: SparkSession, schemas: Mapping[str, Sequence[str]],
                          required: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, missing_columns, passed) from column names only; reads no rows."""
    rows = []
    for t, cols in schemas.items():
        missing = missing_required(cols, required[t])
        rows.append((t, missing, not missing))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("missing_columns", T.ArrayType(T.StringType())),
                           T.StructField("passed", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def gate_not_null(frames: Mapping[str, DataFrame], constrained: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, null_count, passed) for each NOT NULL column, counted."""
    parts = []
    for t, df in frames.items():
        cols = list(constrained[t])
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(cols)])))
        parts.append(stacked.select(F.lit(t).alias("table_name"), "column_name", "null_count",
                                    (F.col("null_count") == 0).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(gate: DataFrame, what: str) -> None:
    """Raise :class:`GateFailed` when any row of a gate result did not pass."""
    failed = gate.filter(~F.col("passed")).limit(20).collect()
    if failed:
        raise GateFailed(f"{what} failed: {[r.asDict() for r in failed]}")


def gate_row_ratio(counts: DataFrame, threshold: float = DEFAULT_MIN_RATIO) -> DataFrame:
    """(table_name, source_rows, target_rows, observed, threshold, passed): retention check."""
    observed = ratio_or_null("staging_rows", "source_rows")
    return counts.select(
        "table_name", F.col("source_rows").cast("bigint"), F.col("staging_rows").cast("bigint").alias("target_rows"),
        observed.alias("observed"), F.lit(float(threshold)).alias("threshold"),
        F.coalesce((F.col("source_rows") > 0) & (observed >= F.lit(float(threshold))), F.lit(False)).alias("passed"))


def gate_error_rate(counts: DataFrame, threshold: float = DEFAULT_MAX_ERROR_RATE) -> DataFrame:
    """(table_name, source_rows, error_rows, observed, threshold, passed): error-rate check."""
    observed = ratio_or_null("error_rows", "source_rows")
    return counts.select(
        "table_name", F.col("source_rows").cast("bigint"), F.col("error_rows").cast("bigint"),
        observed.alias("observed"), F.lit(float(threshold)).alias("threshold"),
        F.coalesce((F.col("source_rows") > 0) & (observed <= F.lit(float(threshold))), F.lit(False)).alias("passed"))


def slo_verdict(counts: DataFrame, min_ratio: float = DEFAULT_MIN_RATIO,
                max_error_rate: float = DEFAULT_MAX_ERROR_RATE) -> DataFrame:
    """(table_name, ratio_passed, error_passed, slo): PASSED only when both checks pass."""
    ratio = gate_row_ratio(counts, min_ratio).select("table_name", F.col("passed").alias("ratio_passed"))
    err = gate_error_rate(counts, max_error_rate).select("table_name", F.col("passed").alias("error_passed"))
    return ratio.join(err, "table_name").select(
        "table_name", "ratio_passed", "error_passed",
        F.when(F.col("ratio_passed") & F.col("error_passed"), "PASSED").otherwise("FAILED").alias("slo"))


def _log_rows(gate: str, df: DataFrame, message: Column) -> DataFrame:
    return df.select(F.lit(gate).alias("gate"), "table_name", F.col("passed"),
                     F.when(F.col("passed"), "PASSED").otherwise("FAILED").alias("status"), message.alias("message"))


def min_rows_log(min_rows: DataFrame) -> DataFrame:
    """The log records of the minimum-row gate, all there is when ingestion stops a run."""
    return _log_rows("QG1", min_rows, F.format_string(
        "the source has %s rows and needs at least %d: %s", F.coalesce(F.col("observed").cast("string"), F.lit("no")), "threshold", "reason"))


def required_log(required: DataFrame) -> DataFrame:
    """The log records of the required-columns gate."""
    return _log_rows("QG2", required, F.when(F.col("passed"), F.lit("all required columns present")).otherwise(
        F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", "))))


def gate_log(min_rows: DataFrame, required: DataFrame, ratio: DataFrame, error_rate: DataFrame) -> DataFrame:
    """One record per gate and table with status and a readable message."""
    parts = [
        min_rows_log(min_rows),
        required_log(required),
        _log_rows("QG3-ratio", ratio, F.format_string(
            "%2$d of %1$d source rows reached staging, a share of %3$s; at least %4$s is wanted", "source_rows", "target_rows",
            F.coalesce(F.col("observed").cast("string"), F.lit("unknown")), F.col("threshold").cast("string"))),
        _log_rows("QG3-error", error_rate, F.format_string(
            "%2$d quarantine records for %1$d source rows, a rate of %3$s; up to %4$s is allowed", "source_rows", "error_rows",
            F.coalesce(F.col("observed").cast("string"), F.lit("unknown")), F.col("threshold").cast("string"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
