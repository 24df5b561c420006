"""The analytics star join and the reports that explain what it drops or multiplies.

Join order is fixed: the fact (clean bookings) first, then customers, then the hotels
dimension. Hotels are a bounded dimension and are broadcast after a proof of their size, so
the fact is never shuffled for that join and the busiest hotel causes no skew. They come last,
so that the shuffle for the customers doesn't carry their columns with every booking. Customers
grow with bookings and are joined by a sort-merge join; adaptive execution splits the
partitions of very busy customers (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, bounded_broadcast
from lodgeline.operators.rules import route_flags
from lodgeline.tables import CUSTOMERS, HOTELS

ENRICHED_COLUMNS = (
    "booking_id", "check_in", "check_out", "stay_duration", "price", "currency", "status_label",
    "customer_id", "customer_name", "customer_email", "customer_signup_date",
    "hotel_id", "hotel_name", "hotel_city", "hotel_country_code", "hotel_star_rating")


def hotel_dimension(hotels_clean: DataFrame) -> DataFrame:
    return hotels_clean.select(
        "hotel_id", F.col("name").alias("hotel_name"), F.col("city").alias("hotel_city"),
        F.col("country_code").alias("hotel_country_code"), F.col("star_rating").alias("hotel_star_rating"))


def customer_dimension(customers_clean: DataFrame) -> DataFrame:
    return customers_clean.select(
        "customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"),
        F.col("signup_date").alias("customer_signup_date"))


def enrich_bookings(bookings_clean: DataFrame, customers_clean: DataFrame, hotels_clean: DataFrame,
                    hotel_broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
                    extra_columns: tuple[str, ...] = (), broadcast_hotels: bool | None = None) -> DataFrame:
    """Inner equi-joins of clean bookings to clean hotels and clean customers, 16 columns.

    Repeated or versioned dimension rows multiply a booking; bookings whose customer or
    hotel has no clean row are dropped. ``extra_columns`` of the fact are kept in front.
    ``broadcast_hotels`` passes a size decision already made (as a stream does once per
    run); by default the hotels' size is measured here.
    """
    hotels = hotel_dimension(hotels_clean)
    if broadcast_hotels is None:
        hotels = bounded_broadcast(hotels, hotel_broadcast_max_bytes)
    elif broadcast_hotels:
        hotels = F.broadcast(hotels)
    joined = (bookings_clean
              .join(customer_dimension(customers_clean), "customer_id", "inner")
              .join(hotels, "hotel_id", "inner"))
    return joined.select(*extra_columns, *ENRICHED_COLUMNS)


def key_status(raw: DataFrame, spec) -> DataFrame:
    """(key, status) per distinct source key: 'clean' when any of its rows is clean, else 'rejected'."""
    is_clean, _ = route_flags(spec.rules, spec.mode)
    return (raw.select(F.col(spec.key).cast("bigint").alias(spec.key), is_clean.alias("_clean"))
            .groupBy(spec.key)
            .agg(F.max("_clean").alias("_any_clean"))
            .select(spec.key, F.when(F.col("_any_clean"), "clean").otherwise("rejected").alias("status")))


def orphan_bookings(bookings_clean: DataFrame, customers_raw: DataFrame, hotels_raw: DataFrame,
                    hotel_broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Clean bookings whose customer or hotel has no clean row, with the reason for each side."""
    hotel_keys = bounded_broadcast(
        key_status(hotels_raw, HOTELS).withColumnRenamed("status", "hotel_status"), hotel_broadcast_max_bytes)
    customer_keys = key_status(customers_raw, CUSTOMERS).withColumnRenamed("status", "customer_status")
    joined = (bookings_clean.select("booking_id", "customer_id", "hotel_id")
              .join(hotel_keys, "hotel_id", "left")
              .join(customer_keys, "customer_id", "left"))
    out = joined.select(
        "booking_id", "customer_id", "hotel_id",
        F.coalesce("customer_status", F.lit("unknown")).alias("customer_status"),
        F.coalesce("hotel_status", F.lit("unknown")).alias("hotel_status"))
    return out.filter((F.col("customer_status") != "clean") | (F.col("hotel_status") != "clean"))


def enriched_fanout(bookings_clean: DataFrame, customers_clean: DataFrame, hotels_clean: DataFrame,
                    hotel_broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Booking triples that the star join emits more than once, with the three factors.

    Counts are pre-aggregated on each side before joining, so no row is multiplied out.
    """
    triples = bookings_clean.groupBy("booking_id", "customer_id", "hotel_id").agg(
        F.count(F.lit(1)).alias("booking_rows"))
    customers = customers_clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    hotels = bounded_broadcast(
        hotels_clean.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("hotel_rows")), hotel_broadcast_max_bytes)
    joined = triples.join(hotels, "hotel_id", "inner").join(customers, "customer_id", "inner")
    enriched = F.col("booking_rows") * F.col("customer_rows") * F.col("hotel_rows")
    return (joined.select("booking_id", "customer_id", "hotel_id", "booking_rows", "customer_rows", "hotel_rows",
                          enriched.alias("enriched_rows"))
            .filter(F.col("enriched_rows") > 1))
