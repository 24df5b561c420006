"""Reconciliation: per-table counts across layers, ratios, verdicts and dashboard series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.numbers import safe_ratio
from lodgeline.operators.gates import DEFAULT_MAX_ERROR_RATE, DEFAULT_MIN_RATIO

REPORT_COLUMNS = ("table_name", "source_rows", "staging_rows", "error_rows", "unaccounted", "row_ratio",
                  "error_rate", "min_ratio", "max_error_rate", "slo")


def table_report(counts: DataFrame, min_ratio: float = DEFAULT_MIN_RATIO,
                 max_error_rate: float = DEFAULT_MAX_ERROR_RATE) -> DataFrame:
    """Per table: counts, unaccounted rows, ratio, error rate, thresholds and verdict."""
    src, stg, err = (F.col(c).cast("bigint") for c in ("source_rows", "staging_rows", "error_rows"))
    ratio = safe_ratio(stg, src)
    rate = safe_ratio(err, src)
    slo = F.when((src > 0) & (ratio >= F.lit(float(min_ratio))) & (rate <= F.lit(float(max_error_rate))),
                 "PASSED").otherwise("FAILED")
    return counts.select(
        "table_name", src.alias("source_rows"), stg.alias("staging_rows"), err.alias("error_rows"),
        (src - stg - err).alias("unaccounted"), ratio.alias("row_ratio"), rate.alias("error_rate"),
        F.lit(float(min_ratio)).alias("min_ratio"), F.lit(float(max_error_rate)).alias("max_error_rate"),
        slo.alias("slo"))


def reconciliation_report(counts: DataFrame, analytics_rows: DataFrame, min_ratio: float = DEFAULT_MIN_RATIO,
                          max_error_rate: float = DEFAULT_MAX_ERROR_RATE) -> DataFrame:
    """The per-table report plus a ``bookings_enriched`` row holding only the analytics total.

    ``analytics_rows`` is a one-row frame with column ``rows``.
    """
    tables = table_report(counts, min_ratio, max_error_rate)
    analytics = analytics_rows.select(
        F.lit("bookings_enriched").alias("table_name"), F.lit(None).cast("bigint").alias("source_rows"),
        F.col("rows").cast("bigint").alias("staging_rows"), F.lit(None).cast("bigint").alias("error_rows"),
        F.lit(None).cast("bigint").alias("unaccounted"), F.lit(None).cast("double").alias("row_ratio"),
        F.lit(None).cast("double").alias("error_rate"), F.lit(None).cast("double").alias("min_ratio"),
        F.lit(None).cast("double").alias("max_error_rate"), F.lit(None).cast("string").alias("slo"))
    return tables.unionByName(analytics)


def dashboard_series(report: DataFrame) -> DataFrame:
    """(table_name, series, n_rows, slo): the report's table rows unpivoted for charting."""
    tables = report.filter(F.col("source_rows").isNotNull())
    return tables.select("table_name", F.inline(F.array(
        F.struct(F.lit("source").alias("series"), F.col("source_rows").alias("n_rows")),
        F.struct(F.lit("staging").alias("series"), F.col("staging_rows").alias("n_rows")),
        F.struct(F.lit("errors").alias("series"), F.col("error_rows").alias("n_rows")))), "slo")
