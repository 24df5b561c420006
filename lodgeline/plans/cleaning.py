"""The cleaning job of one table: split raw rows into clean (staging) and quarantine.

One spec-driven job replaces three near-identical scripts. The plan per table is:

* schema gate on the inferred schema (no scan);
* quarantine pass: scan, observe input count and per-column NULL counts, compute the
  fired reasons per row, explode to one record per reason, observe the record count, write;
* clean pass: scan with the clean predicate as a plain conjunction (pushed into the
  Parquet scan), project to typed columns, observe the clean count, write.

Two scans in total, no shuffle, and every metric is collected by ``observe`` while the
data is written instead of by extra counting jobs.
"""

from __future__ import annotations


import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.numbers import now_utc
from lodgeline.session import unique_suffix
from lodgeline.operators.rules import keep_valid_condition, reject_rows, route_flags
from lodgeline.sources.files import write_quarantine, write_staging
from lodgeline.tables import TableSpec

log = logging.getLogger(__name__)


class MissingColumnsError(Exception):
    """A source lacks required columns; the job stops before reading any row."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table}: missing required columns {missing}")
        self.table = table
        self.missing = missing


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required names absent from the schema, in the order required; case-sensitive."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, spec: TableSpec) -> None:
    missing = missing_columns(df, spec.required)
    if missing:
        raise MissingColumnsError(spec.name, missing)


def raw_columns(spec: TableSpec):
    """The raw columns of a table in declared order and type."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.raw_schema.fields]


def clean_frame(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed clean rows: every rule FALSE, projected to the staging schema."""
    return raw.filter(keep_valid_condition(spec.rules)).select(*spec.clean_projection())


def error_frame(raw: DataFrame, spec: TableSpec, run_ts: dt.datetime | None = None) -> DataFrame:
    """Quarantine records: raw values, table extras, ``error_reason`` and ``error_timestamp``."""
    keep = raw_columns(spec) + spec.error_extras()
    return reject_rows(raw, spec.rules, spec.mode, run_ts or now_utc(), keep)


def unrouted_frame(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, source_key, reason) for rows that reach neither output."""
    is_clean, reasons = route_flags(spec.rules, spec.mode)
    return raw.filter(~is_clean & (F.size(reasons) == 0)).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("bigint").alias("source_key"),
        F.lit(spec.unrouted_reason).alias("reason"))


def routing_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row of split counts for a table, from a single scan and global aggregate."""
    is_clean, reasons = route_flags(spec.rules, spec.mode)
    n = F.size("_reasons")
    flagged = raw.select(is_clean.alias("_clean"), reasons.alias("_reasons"))
    return flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("_clean").alias("clean_rows"),
        F.sum(n).alias("error_records"),
        F.count_if(n > 0).alias("rejected_rows"),
        F.count_if(n >= 2).alias("two_reason_rows"),
        F.count_if(~F.col("_clean") & (n == 0)).alias("unrouted_rows"),
    ).select(F.lit(spec.name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                 "input_rows", "clean_rows", "error_records", "rejected_rows", "two_reason_rows", "unrouted_rows")])


@dataclass
class CleaningResult:
    """What one cleaning run wrote and measured."""

    table: str
    clean_path: str
    error_path: str
    input_rows: int
    clean_rows: int
    error_rows: int
    null_counts: dict[str, int] = field(default_factory=dict)
    elapsed_seconds: float = 0.0
    run_ts: dt.datetime | None = None


def run_cleaning_job(spark: SparkSession, spec: TableSpec, raw: DataFrame, clean_path: str, error_path: str,
                     run_ts: dt.datetime | None = None) -> CleaningResult:
    """Gate, profile, split and write one table; both sinks are replaced.

    The quarantine is written first (it carries the input observation) and the clean
    output second; a failure before both writes finish is repaired by rerunning, since
    each sink is overwritten as a whole.
    """
    start = time.perf_counter()
    check_required_columns(raw, spec)
    run_ts = run_ts or now_utc()

    obs_in = Observation(f"{spec.name}_input" + unique_suffix())
    profiled = raw.observe(obs_in, F.count(F.lit(1)).alias("__rows"),
                           *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}")
                             for i, c in enumerate(raw.columns)])
    obs_err = Observation(f"{spec.name}_errors" + unique_suffix())
    errors = error_frame(profiled, spec, run_ts).observe(obs_err, F.count(F.lit(1)).alias("n"))
    write_quarantine(errors, error_path)

    obs_clean = Observation(f"{spec.name}_clean" + unique_suffix())
    clean = clean_frame(raw, spec).observe(obs_clean, F.count(F.lit(1)).alias("n"))
    write_staging(clean, clean_path)

    metrics_in = obs_in.get
    nulls = {c: int(metrics_in.get(f"__null_{i}", 0) or 0) for i, c in enumerate(raw.columns)}
    result = CleaningResult(
        table=spec.name, clean_path=clean_path, error_path=error_path,
        input_rows=int(metrics_in.get("__rows", 0) or 0), clean_rows=int(obs_clean.get.get("n", 0) or 0),
        error_rows=int(obs_err.get.get("n", 0) or 0), null_counts=nulls,
        elapsed_seconds=time.perf_counter() - start, run_ts=run_ts)
    log.info("%s: input=%d clean=%d errors=%d in %.2fs; NULLs before cleaning %s", spec.name, result.input_rows,
             result.clean_rows, result.error_rows, result.elapsed_seconds, nulls)
    return result
