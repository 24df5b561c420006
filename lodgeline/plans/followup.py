"""What corrections of a source changed: values in staging and keys in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import bounded_broadcast
from lodgeline.operators.revise import keys_of, revised
from lodgeline.operators.rules import fired_reasons, keep_valid
from lodgeline.plans.cleaning import clean_frame
from lodgeline.tables import TableSpec


def staging_drift(base: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned values that only one side of a revision has, for keys that are clean on both sides.

    (table_name, column_name, source_key, side, value, price); value is text, but a price is a number in its
    own column. Only changed keys are read and cleaned twice; all columns share one shuffle.
    """
    before = clean_frame(base.join(bounded_broadcast(keys_of(changes, spec.key)), spec.key, "left_semi"), spec)
    after = clean_frame(changes, spec)
    both = keys_of(before, spec.key).join(keys_of(after, spec.key), spec.key)

    def cells(df: DataFrame, side: str) -> DataFrame:
        value = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value") if c == "price" else
                          F.col(c).cast("string").alias("value"), (F.col(c) if c == "price" else F.lit(None)).cast("double").alias("price"))
                 for c in df.columns if c != spec.key]
        return df.join(both, spec.key, "left_semi").select(F.col(spec.key).alias("source_key"), F.inline(F.array(*value))).withColumn("side", F.lit(side))

    seen = cells(before, "before").union(cells(after, "after")).groupBy("source_key", "column_name", "value", "price").agg(
        F.min("side").alias("side"), F.max("side").alias("other"))
    return seen.filter("side = other").select(F.lit(spec.name).alias("table_name"), "column_name", "source_key", "side", "value", "price")


def quarantine_followup(base: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, source_key, error_reason, status, now_clean) of every key rejected before or after a revision.

    open: rejected for this reason before and after; resolved: only before; new: only after. now_clean tells
    whether the key has a clean row afterwards.
    """
    def rejected(df: DataFrame, before: bool) -> DataFrame:
        return df.select(F.col(spec.key).cast("bigint").alias("source_key"), F.explode(fired_reasons(spec.rules, spec.mode)).alias("error_reason"),
                         F.lit(before).alias("before"), F.lit(not before).alias("after"))

    now = revised(base, changes, spec.key)
    found = rejected(base, True).union(rejected(now, False)).groupBy("source_key", "error_reason").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    clean = keep_valid(now, spec.rules).select(F.col(spec.key).cast("bigint").alias("source_key"), F.lit(True).alias("clean")).distinct()
    status = F.when(F.col("before") & F.col("after"), "open").when(F.col("before"), "resolved").otherwise("new")
    return found.join(clean, "source_key", "left").select(
        F.lit(spec.name).alias("table_name"), "source_key", "error_reason", status.alias("status"), F.coalesce("clean", F.lit(False)).alias("now_clean"))
