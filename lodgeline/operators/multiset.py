"""Whole-row multiset operators: repeated rows, versions per key, multiset differences.

Rows are compared on every column with NULL equal to NULL and NaN equal to NaN, which is
exactly how Spark groups keys, so all of these are aggregations (partial aggregation on
the map side, one shuffle on the grouping key) and never self-joins or pair emission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(df: DataFrame) -> list[str]:
    return [f"`{c}`" for c in df.columns]


def null_safe(columns) -> list[Column]:
    """Columns to hash a row by: hashing skips NULLs, so each column's NULL flag goes with it."""
    return [x for c in columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]


def row_copies(df: DataFrame) -> DataFrame:
    """Every distinct whole row with its number of occurrences as ``n_copies``."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias("n_copies"))


def repeated_rows(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, source_key, n_copies) for whole rows that occur two or more times."""
    return (row_copies(df).filter(F.col("n_copies") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("source_key"),
                    F.col("n_copies").cast("bigint")))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, source_key, n_rows, n_versions) for key values held by two or more rows.

    Two aggregation steps: distinct whole rows with their counts, then per key the total
    rows and the number of distinct versions. Both shuffle on well-spread keys and are
    pre-aggregated, so a very frequent key costs one partial row per task.
    """
    versions = row_copies(df)
    per_key = versions.groupBy(key).agg(F.sum("n_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (per_key.filter(F.col("n_rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("source_key"),
                    F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint")))


def multiset_difference(left: DataFrame, right: DataFrame, key: str, table_name: str,
                        left_more: str = "missing_in_right", right_more: str = "extra_in_right") -> DataFrame:
    """Whole rows whose occurrence counts differ between two frames with the same columns.

    Rows are tagged +1 (left) and -1 (right), unioned and summed per whole row: one
    shuffle and no join, so NULLs and NaNs compare equal without null-safe join keys.
    """
    cols = left.columns
    signed = (left.select(*[F.col(f"`{c}`") for c in cols], F.lit(1).alias("_sign"))
              .unionByName(right.select(*[F.col(f"`{c}`") for c in cols], F.lit(-1).alias("_sign"))))
    net = signed.groupBy(*[f"`{c}`" for c in cols]).agg(F.sum("_sign").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("source_key"),
        F.when(F.col("_net") > 0, F.lit(left_more)).otherwise(F.lit(right_more)).alias("side"),
        F.abs("_net").cast("bigint").alias("n"))


def differing_parts(left: DataFrame, right: DataFrame, parts: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Both frames without the rows that surely match, found by comparing sums of hashes.

    Rows are dealt into parts by their hash, and only a count and two sums per part are shuffled. Parts
    in which these agree hold the same rows. Equal frames come back empty.
    """
    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*null_safe(left.columns)))

    def part(df: DataFrame) -> Column:
        return F.pmod(df["_hash"], F.lit(parts))

    def sums(df: DataFrame, sign: int) -> DataFrame:
        second = F.xxhash64(F.lit(1), *null_safe(left.columns))
        return df.select(part(df).alias("_part"), F.lit(sign).alias("n"), *[
            (sign * h.cast("decimal(38,0)")).alias(name) for name, h in (("a", F.col("_hash")), ("b", second))])

    one, two = dealt(left), dealt(right)
    net = sums(one, 1).union(sums(two, -1)).groupBy("_part").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b")])
    open_parts = [row["_part"] for row in net.filter("n != 0 or a != 0 or b != 0").select("_part").collect()]  # `parts` at most
    return tuple(df.filter(part(df).isin(open_parts)).drop("_hash") if open_parts else df.drop("_hash").limit(0) for df in (one, two))


def content_fingerprint(df: DataFrame) -> DataFrame:
    """(rows, fingerprint): an order-independent checksum of a frame's multiset of rows."""
    h = F.xxhash64(*null_safe(df.columns))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).alias("fingerprint"))


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row (rows_first, rows_second, rows_removed, rows_added) on two states of a table.

    Copies of whole rows that only one state has count as removed or added. Rows meet as two
    64-bit hashes, so the shuffle carries no values.
    """
    def hashed(df: DataFrame, first: int) -> DataFrame:
        columns = null_safe(before.columns)
        return df.select(F.xxhash64(*columns).alias("_a"), F.xxhash64(F.lit(1), *columns).alias("_b"),
                         F.lit(first).alias("_first"), F.lit(1 - first).alias("_second"))

    counts = hashed(before, 1).union(hashed(after, 0)).groupBy("_a", "_b").agg(F.sum("_first").alias("f"), F.sum("_second").alias("s"))
    return counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in (
        ("rows_first", F.col("f")), ("rows_second", F.col("s")), ("rows_removed", F.greatest(F.col("f") - F.col("s"), F.lit(0))),
        ("rows_added", F.greatest(F.col("s") - F.col("f"), F.lit(0))))])
