"""Jobs on finished migrations: revisions, names, follow-ups and reports.

Each takes ``(spark, source_root)``. With ``target``, the folder of a finished migration, reports read its
analytics table instead of joining the sources.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators.profile import null_profile
from lodgeline.operators.revise import revised
from lodgeline.operators.rules import reject_null, reject_sentinel
from lodgeline.plans import cleaning, enrich, followup, reports, upkeep
from lodgeline.plans.described import Described, Star, migrate_star
from lodgeline.plans.masking import mask_target as write_masked
from lodgeline.session import new_run_dir
from lodgeline.sources.files import read_source, source_path, write_parquet
from lodgeline.sources.versions import Target, table_schemas
from lodgeline.tables import SPECS, TABLE_ORDER, TableSpec

CHANGES = {"hotels": "hotel_changes", "customers": "customer_changes", "bookings": "booking_changes"}

# Order lines with their orders and parts, described for ``migrate_star``.
ORDER_LINES = Star(
    fact=Described("lineitem", {
        "order_key": "l_orderkey", "part_key": "l_partkey", "line_number": "l_linenumber", "price": "l_extendedprice",
        "return_label": "CASE l_returnflag WHEN 'R' THEN 'RETURNED' WHEN 'A' THEN 'ACCEPTED' WHEN 'N' THEN 'NONE' END",
        "ship_date": "CAST(l_shipdate AS DATE)"},
        required=("l_orderkey", "l_partkey", "l_linenumber", "l_extendedprice", "l_returnflag", "l_shipdate"),
        rules=(reject_null("l_extendedprice", "null_price"),)),
    dimensions={
        "order_key": Described("orders", {"order_key": "o_orderkey", "order_date": "CAST(o_orderdate AS DATE)", "order_priority": "o_orderpriority"},
                               required=("o_orderkey", "o_orderdate", "o_orderpriority"),
                               rules=(reject_sentinel("o_orderpriority", "4-NOT SPECIFIED", "unspecified_priority"),)),
        "part_key": Described("part", {"part_key": "p_partkey", "part_name": "p_name", "part_type": "p_type"},
                              required=("p_partkey", "p_name", "p_type"), rules=(reject_null("p_type", "null_type"),))},
    columns=("order_key", "line_number", "price", "return_label", "ship_date", "order_date", "order_priority", "part_key", "part_name", "part_type"))


def _target(spark: SparkSession, label: str, target: str | None) -> Target:
    return Target(target.rstrip("/") if target else new_run_dir(spark, label))


def _enriched(spark: SparkSession, source_root: str, target: str | None) -> DataFrame:
    if target:
        version = Target(target.rstrip("/")).current(spark)
        if version is None:
            raise ValueError(f"nothing has been migrated to {target} yet")
        return version.read(spark, *upkeep.ANALYTICS)
    clean = {t: cleaning.clean_frame(read_source(spark, source_root, t), SPECS[t]) for t in TABLE_ORDER}
    return enrich.enrich_bookings(clean["bookings"], clean["customers"], clean["hotels"])


def _revision(spark: SparkSession, source_root: str, spec: TableSpec) -> tuple[DataFrame, DataFrame, TableSpec]:
    return read_source(spark, source_root, spec.name), read_source(spark, source_root, CHANGES[spec.name]), spec


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def migrate_revised(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Migrate, apply the source's corrections, migrate again; rows that this removed and added per table."""
    at = _target(spark, "revised", target)
    upkeep.migrate_into(spark, {t: source_path(source_root, t) for t in TABLE_ORDER}, at)
    first = at.current(spark)
    corrected = new_run_dir(spark, "corrected-sources")
    for spec in SPECS.values():
        base, changes, _ = _revision(spark, source_root, spec)
        write_parquet(revised(base, changes, spec.key), source_path(corrected, spec.name))
    upkeep.migrate_into(spark, {t: source_path(corrected, t) for t in TABLE_ORDER}, at)
    return upkeep.version_changes(spark, first, at.current(spark))


def migrate_named_target(spark: SparkSession, source_root: str, target: str | None = None, database_prefix: str | None = None) -> DataFrame:
    """Migrate, name the ten tables ``<prefix><layer>.<table>``, and describe every column as read by name."""
    prefix = f"migration_{uuid.uuid4().hex[:8]}_" if database_prefix is None else database_prefix
    upkeep.migrate_into(spark, {t: source_path(source_root, t) for t in TABLE_ORDER}, _target(spark, "named", target), prefix)
    parts = []
    for layer, name in table_schemas():
        table = spark.table(f"`{prefix}{layer}`.`{name}`")
        types = F.create_map(*[F.lit(x) for field in table.schema for x in (field.name, field.dataType.simpleString())])
        parts.append(null_profile(table, name).select(
            F.lit(layer).alias("layer"), "table_name", "column_name", types[F.col("column_name")].alias("data_type"),
            F.col("row_count").alias("n_rows"), F.col("null_count").alias("n_nulls")))
    return _union(parts)


def staging_drift(spark: SparkSession, source_root: str) -> DataFrame:
    """Cleaned values that changed with the source's corrections, per table, column and key."""
    return _union([followup.staging_drift(*_revision(spark, source_root, spec)) for spec in SPECS.values()])


def quarantine_followup(spark: SparkSession, source_root: str) -> DataFrame:
    """Rejected keys after the source's corrections: still open, resolved or new."""
    return _union([followup.quarantine_followup(*_revision(spark, source_root, spec)) for spec in SPECS.values()])


def hotel_occupancy(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Confirmed bookings in the house per hotel and night, and how many of them arrive."""
    return reports.hotel_occupancy(_enriched(spark, source_root, target))


def customer_trips(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Adjoining and overlapping stays of every customer as trips, with nights booked twice."""
    return reports.customer_trips(_enriched(spark, source_root, target))


def revenue_report(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Confirmed revenue per hotel, month and currency with totals, each booking counted once."""
    return reports.revenue_report(_enriched(spark, source_root, target))


def bookings_latest(spark: SparkSession, source_root: str) -> DataFrame:
    """The current rows of every booking: landed files supersede the source and earlier files."""
    base = read_source(spark, source_root, "bookings").withColumn("landed_at", F.lit(None).cast("timestamp"))
    return reports.latest_bookings(base, reports.first_landings(read_source(spark, source_root, "booking_landings")))


def migrate_order_lines(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    """Migrate order lines, orders and parts by their description; returns their analytics table."""
    return migrate_star(spark, ORDER_LINES, {t: source_path(source_root, t) for t in ORDER_LINES.tables},
                        target.rstrip("/") if target else new_run_dir(spark, "order-lines"))


def mask_target(spark: SparkSession, source_root: str, target: str | None = None, copy: str | None = None,
                secret: str | None = None) -> DataFrame:
    """A copy of a migration in which customers have pseudonyms; returns its analytics table.

    Without a secret the pseudonyms can't be repeated by a later run. Without a target the sources are migrated first.
    """
    at = _target(spark, "unmasked", target)
    if not target:
        upkeep.migrate_into(spark, {t: source_path(source_root, t) for t in TABLE_ORDER}, at)
    version = at.current(spark)
    if version is None:
        raise ValueError(f"nothing has been migrated to {target} yet")
    masked = write_masked(spark, version, _target(spark, "masked", copy), (secret or secrets.token_hex(32)).encode())
    return masked.read(spark, *upkeep.ANALYTICS)
