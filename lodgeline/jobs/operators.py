"""Single operators run over the source tables, one ``(spark, source_root)`` function each.

These expose the building blocks of the cleaning and migration jobs one at a time, so
each can be run, timed and checked alone on real tables: scans and sinks, the row rules,
the scalar functions, the two dimension joins and the counting operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline import functions as fn
from lodgeline.operators import rules
from lodgeline.plans import audits
from lodgeline.plans.cleaning import clean_frame, raw_columns
from lodgeline.plans.enrich import customer_dimension, hotel_dimension
from lodgeline.session import new_run_dir
from lodgeline.sources import files, layers
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS, TABLE_ORDER


def _src(spark: SparkSession, source_root: str, table: str) -> DataFrame:
    return files.read_source(spark, source_root, table)


def scan_parquet(spark: SparkSession, source_root: str) -> DataFrame:
    """Every row of the bookings source, schema inferred from the files."""
    return files.scan_parquet(spark, files.source_path(source_root, "bookings"))


def write_staging(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean hotels written to a staging location, replacing it; read back."""
    path = layers.Layout(new_run_dir(spark, "write-staging")).staging("hotels")
    files.write_staging(clean_frame(_src(spark, source_root, "hotels"), HOTELS), path)
    return spark.read.parquet(path)


def write_quarantine(spark: SparkSession, source_root: str) -> DataFrame:
    """Rejected bookings written to a quarantine location, replacing it; read back."""
    from lodgeline.plans.cleaning import error_frame

    path = layers.Layout(new_run_dir(spark, "write-quarantine")).quarantine("bookings")
    files.write_quarantine(error_frame(_src(spark, source_root, "bookings"), BOOKINGS), path)
    return spark.read.parquet(path)


def publish_table(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean customers published twice to one location: the table holds one copy."""
    path = layers.Layout(new_run_dir(spark, "publish")).staging("customers")
    df = clean_frame(_src(spark, source_root, "customers"), CUSTOMERS)
    layers.publish_table(spark, df, path)
    layers.publish_table(spark, df, path)
    return spark.read.parquet(path)


def reject_null(spark: SparkSession, source_root: str) -> DataFrame:
    """Hotels rows with a NULL city, tagged null_city."""
    hotels = _src(spark, source_root, "hotels")
    rule = rules.reject_null("city", "null_city")
    return rules.reject_rows(hotels, [rule], keep=raw_columns(HOTELS)).drop("error_timestamp")


def reject_sentinel(spark: SparkSession, source_root: str) -> DataFrame:
    """Hotels rows whose rating is the 0 sentinel, tagged invalid_star_rating."""
    hotels = _src(spark, source_root, "hotels")
    rule = rules.reject_sentinel("star_rating", 0, "invalid_star_rating")
    return rules.reject_rows(hotels, [rule], keep=raw_columns(HOTELS)).drop("error_timestamp")


def reject_unparseable(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers whose non-NULL signup date is not an exact yyyyMMdd date, text kept."""
    customers = _src(spark, source_root, "customers")
    rule = rules.reject_unparseable("signup_date", "invalid_date_format")
    return rules.reject_rows(customers, [rule], keep=raw_columns(CUSTOMERS)).drop("error_timestamp")


def reject_first_match(spark: SparkSession, source_root: str) -> DataFrame:
    """Bookings with at most one reason: invalid_status, else null_price behind a known status."""
    bookings = _src(spark, source_root, "bookings")
    return rules.reject_rows(bookings, BOOKINGS.rules, rules.MODE_FIRST,
                             keep=raw_columns(BOOKINGS)).drop("error_timestamp")


def keep_valid(spark: SparkSession, source_root: str) -> DataFrame:
    """Hotels rows for which every rule is FALSE, raw values unchanged."""
    return rules.keep_valid(_src(spark, source_root, "hotels"), HOTELS.rules).select(*raw_columns(HOTELS))


def tag_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Bookings with status 4 tagged with a reason and the run's rejection instant."""
    bookings = _src(spark, source_root, "bookings").filter(F.col("booking_status") == 4)
    return rules.tag_errors(bookings.select(*raw_columns(BOOKINGS)), "invalid_status")


def union_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Bag union of the hotels rule rejects: a row breaking both rules appears twice."""
    hotels = _src(spark, source_root, "hotels")
    return rules.reject_rows(hotels, HOTELS.rules, rules.MODE_ALL, keep=raw_columns(HOTELS)).drop("error_timestamp")


def project_rename(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean customers projected and renamed as the analytics customer dimension."""
    return customer_dimension(clean_frame(_src(spark, source_root, "customers"), CUSTOMERS))


def join_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean bookings inner-joined to clean customers on customer_id."""
    bookings = clean_frame(_src(spark, source_root, "bookings"), BOOKINGS)
    customers = customer_dimension(clean_frame(_src(spark, source_root, "customers"), CUSTOMERS))
    return bookings.join(customers, "customer_id", "inner").select(
        "booking_id", "customer_id", "customer_name", "customer_email", "customer_signup_date")


def join_hotels(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean bookings inner-joined to clean hotels on hotel_id (hotels broadcast after a size proof)."""
    from lodgeline.operators.joins import bounded_broadcast

    bookings = clean_frame(_src(spark, source_root, "bookings"), BOOKINGS)
    hotels = bounded_broadcast(hotel_dimension(clean_frame(_src(spark, source_root, "hotels"), HOTELS)))
    return bookings.join(hotels, "hotel_id", "inner").select(
        "booking_id", "hotel_id", "hotel_name", "hotel_city", "hotel_country_code", "hotel_star_rating")


def row_count(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact row count of each source table."""
    return audits.row_counts({t: _src(spark, source_root, t) for t in TABLE_ORDER})


def map_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Each booking's status code with its label; unknown codes give NULL."""
    return _src(spark, source_root, "bookings").select(
        "booking_id", "booking_status", fn.map_values("booking_status", fn.STATUS_LABELS).alias("status_label"))


def parse_date(spark: SparkSession, source_root: str) -> DataFrame:
    """Each customer's signup string with its parsed date (NULL when malformed)."""
    return _src(spark, source_root, "customers").select(
        "customer_id", "signup_date", fn.parse_date("signup_date").alias("signup_day"))


def date_diff(spark: SparkSession, source_root: str) -> DataFrame:
    """Each booking's signed stay in days from its parsed dates."""
    return _src(spark, source_root, "bookings").select(
        "booking_id", fn.stay_days(fn.parse_date("check_in"), fn.parse_date("check_out")).alias("stay_duration"))


def cast_int(spark: SparkSession, source_root: str) -> DataFrame:
    """Each hotel's country code as int."""
    return _src(spark, source_root, "hotels").select("hotel_id", fn.cast_int("country_code").alias("country_code"))


def rejection_time(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantine record counts per table with the one rejection instant of this run."""
    counts = audits.routing_summary({t: _src(spark, source_root, t) for t in TABLE_ORDER})
    return counts.select("table_name", "error_records", fn.rejection_time().alias("error_timestamp"))


def date_offset_format(spark: SparkSession, source_root: str) -> DataFrame:
    """Each booking's check-in moved one day on and written back as yyyyMMdd."""
    return _src(spark, source_root, "bookings").select(
        "booking_id", "check_in", fn.date_offset_format(fn.parse_date("check_in"), 1).alias("next_day"))


def safe_ratio(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean share of each source table, 0 for an empty table."""
    counts = audits.routing_summary({t: _src(spark, source_root, t) for t in TABLE_ORDER})
    return counts.select("table_name", fn.safe_ratio("clean_rows", "input_rows").alias("clean_ratio"))
