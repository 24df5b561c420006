"""Counting operators: row counts, NULL profiles and labelled count stacks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, column_name, null_count, row_count) for every column.

    One global aggregate (partial per task, one tiny final merge), then unpivoted.
    NaN, empty strings and blanks are values, not NULL.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return agg.select(F.lit(table_name).alias("table_name"), stack, F.col("__rows").alias("row_count")).select(
        "table_name", F.col("position").cast("int"), "column_name", F.col("null_count").cast("bigint"),
        F.col("row_count").cast("bigint"))


def row_count(df: DataFrame) -> int:
    """Exact row count (partial counts per task, summed)."""
    return df.count()


def union_table_counts(counts: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Stack ``(layer, tbl, rows)`` for many tables as one plan; empty tables give 0.

    Each input contributes a one-row global count, so the whole result is a union of
    small aggregates computed in a single job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(tbl).alias("tbl"), F.col("rows").cast("bigint"))
        for (layer, tbl), df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
