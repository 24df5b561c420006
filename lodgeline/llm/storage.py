"""Intermediate tables that outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to a new folder below ``spark.checkpoint.dir`` and read it from there.

    Later steps neither compute it again nor depend on executors that made it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")
