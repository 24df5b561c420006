"""Migration of any star of tables that the caller describes.

A description names each table's rules, the columns of its clean output, its minimum rows and the key by
which a dimension joins the fact. From that alone the tables pass the same gates and layers as the hotel
tables: raw copy, clean rows, quarantine, joined analytics table and verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.numbers import now_utc
from lodgeline.operators import gates
from lodgeline.operators.joins import bounded_broadcast
from lodgeline.operators.profile import union_table_counts
from lodgeline.operators.rules import MODE_ALL, Rule, keep_valid, reject_rows
from lodgeline.plans.reconcile import table_report
from lodgeline.sources.files import write_parquet
from lodgeline.sources.layers import ingest_raw, run_concurrently


@dataclass(frozen=True)
class Described:
    """A source table. ``columns`` gives each column of the clean rows as SQL over the source's columns."""

    name: str
    columns: Mapping[str, str]
    required: Sequence[str]
    rules: Sequence[Rule] = ()
    mode: str = MODE_ALL
    min_rows: int = 1


@dataclass(frozen=True)
class Star:
    """A fact, its dimensions, each with the clean column that it shares with the fact, and the joined columns in order."""

    fact: Described
    dimensions: Mapping[str, Described]
    columns: Sequence[str]
    min_ratio: float = gates.DEFAULT_MIN_RATIO
    max_error_rate: float = gates.DEFAULT_MAX_ERROR_RATE

    @property
    def tables(self) -> dict[str, Described]:
        return {t.name: t for t in (*self.dimensions.values(), self.fact)}


def migrate_star(spark: SparkSession, star: Star, sources: Mapping[str, str], root: str) -> DataFrame:
    """Migrate the described tables from ``sources`` to ``root``; returns the analytics table.

    Below ``root`` are ``raw``, ``staging`` and ``quarantine`` with a folder per table, ``analytics``, and
    ``meta/gate_log`` and ``meta/report``. A source that is missing, too small or lacks a required column
    stops the run before anything is cleaned. A verdict of FAILED stops nothing.
    """
    tables = star.tables
    minimum = {name: t.min_rows for name, t in tables.items()}
    ingested = ingest_raw(spark, sources, lambda name: f"{root}/raw/{name}", minimum, tuple(tables))
    observed = gates.gate_min_rows(ingested.select("table_name", F.col("rows_ingested").alias("observed")), minimum)
    gates.enforce(observed, "minimum rows")
    raw = {name: spark.read.parquet(f"{root}/raw/{name}") for name in tables}
    required = gates.gate_required_columns(spark, {name: df.columns for name, df in raw.items()}, {name: t.required for name, t in tables.items()})
    gates.enforce(required, "required source columns")

    run_ts = now_utc()
    run_concurrently([job for name, t in tables.items() for job in (
        lambda name=name, t=t: write_parquet(keep_valid(raw[name], t.rules).select(*[F.expr(x).alias(c) for c, x in t.columns.items()]), f"{root}/staging/{name}"),
        lambda name=name, t=t: write_parquet(reject_rows(raw[name], t.rules, t.mode, run_ts), f"{root}/quarantine/{name}"))])

    layers = {(layer, name): spark.read.parquet(f"{root}/{layer}/{name}") for layer in ("raw", "staging", "quarantine") for name in tables}
    joined = layers["staging", star.fact.name]
    for key, dimension in star.dimensions.items():
        joined = joined.join(bounded_broadcast(layers["staging", dimension.name]), key)
    write_parquet(joined.select(*star.columns), f"{root}/analytics")

    counts = union_table_counts(layers).groupBy(F.col("tbl").alias("table_name")).agg(*[
        F.max(F.when(F.col("layer") == layer, F.col("rows"))).alias(column)
        for layer, column in (("raw", "source_rows"), ("staging", "staging_rows"), ("quarantine", "error_rows"))])
    write_parquet(table_report(counts, star.min_ratio, star.max_error_rate), f"{root}/meta/report")
    write_parquet(gates.gate_log(observed, required, gates.gate_row_ratio(counts, star.min_ratio),
                                 gates.gate_error_rate(counts, star.max_error_rate)), f"{root}/meta/gate_log")
    return spark.read.parquet(f"{root}/analytics")
