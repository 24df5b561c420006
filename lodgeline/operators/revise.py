"""Corrections sent by a source: the rows of a key replace all rows that it had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import bounded_broadcast


def keys_of(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among ``keys``, with df's columns in their order."""
    return df.join(bounded_broadcast(keys), key, "left_anti").select(df.columns)


def revised(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``base`` after ``changes``: changed keys have only their new rows, new keys are added."""
    return without_keys(base, keys_of(changes, key), key).unionByName(changes.select(base.columns))


def changed_keys(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The keys of ``changes`` whose rows, repeats included, aren't already those of ``base``."""
    held = base.join(bounded_broadcast(keys_of(changes, key)), key, "left_semi")
    rows = changes.select(*base.columns, F.lit(1).alias("_sign")).unionByName(held.select(*base.columns, F.lit(-1).alias("_sign")))
    return rows.groupBy(*base.columns).agg(F.sum("_sign").alias("_more")).filter("_more != 0").select(key).distinct()
