"""Reports on the analytics table, and the current state of bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgeline.operators.joins import bounded_broadcast
from lodgeline.operators.stays import confirmed_rows, coverage, nights_by_booking
from lodgeline.session import new_run_dir
from lodgeline.sources.files import write_parquet
from lodgeline.tables import BOOKINGS


STAYS_PER_TASK = 250_000


def _stays(enriched: DataFrame, *columns: str) -> DataFrame:
    """The confirmed stays, dealt out by booking.

    The analytics join leaves all bookings of a customer in one task, and Spark would keep them there for every
    later step of the report. Written once, they are also joined only once, and their number tells how many tasks they need.
    """
    path = new_run_dir(enriched.sparkSession, "stays")
    write_parquet(confirmed_rows(enriched, *columns), path)
    rows = enriched.sparkSession.read.parquet(path)
    return rows.repartition(rows.count() // STAYS_PER_TASK + 1, "booking_id").distinct()


def hotel_occupancy(enriched: DataFrame) -> DataFrame:
    """Bookings in the house and arrivals per hotel and night; nights without guests have no row."""
    stays = _stays(enriched, "hotel_id")
    nights = coverage(nights_by_booking(stays, "hotel_id"), "hotel_id").filter("covering > 0").select(
        "hotel_id", F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("night"), F.col("covering").alias("bookings_in_house"))
    arrivals = stays.select("hotel_id", F.col("check_in").alias("night"), "booking_id").distinct().groupBy("hotel_id", "night").agg(
        F.count("*").alias("arrivals"))
    return nights.join(arrivals, ["hotel_id", "night"], "left").select(
        "hotel_id", "night", F.col("bookings_in_house").cast("bigint"), F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"))


def customer_trips(enriched: DataFrame) -> DataFrame:
    """Stays of a customer that overlap or follow each other on the same day, as one trip.

    A trip ends on a day after which no booking covers the night. double_nights are nights of several bookings.
    """
    stays = _stays(enriched, "customer_id", "hotel_id")
    plain = stays.drop("hotel_id").distinct()
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = coverage(nights_by_booking(plain, "customer_id"), "customer_id", plain).withColumn(
        "trip", F.coalesce(F.sum(F.when(F.col("covering") == 0, 1).otherwise(0)).over(before), F.lit(0)))
    twice = F.when(F.col("covering") > 1, F.date_diff("next_day", "day")).otherwise(0)
    trips = days.groupBy("customer_id", "trip").agg(F.min("day").alias("trip_start"), F.max("day").alias("trip_end"),
                                                    F.sum(twice).alias("double_nights"))
    members = stays.select("customer_id", F.col("check_in").alias("day"), "booking_id", "hotel_id").distinct().join(
        days.select("customer_id", "day", "trip"), ["customer_id", "day"]).groupBy("customer_id", "trip").agg(
        F.count_distinct("booking_id").alias("n_bookings"), F.count_distinct("hotel_id").alias("n_hotels"))
    return trips.join(members, ["customer_id", "trip"]).select(
        "customer_id", "trip_start", "trip_end", "n_bookings", "n_hotels", F.col("double_nights").cast("bigint"))


def revenue_report(enriched: DataFrame) -> DataFrame:
    """Confirmed revenue per hotel, month and currency, with totals; no booking counts twice.

    A booking whose rows disagree in status, hotel, arrival, price or currency is disputed: it is counted
    where it occurs, without revenue.
    """
    currency = F.upper(F.trim("currency"))
    versions = enriched.select("booking_id", "status_label", "hotel_id", "check_in", "price", currency.alias("currency")).distinct()
    booking = Window.partitionBy("booking_id")
    confirmed = F.coalesce(F.col("status_label") == "CONFIRMED", F.lit(False))
    rows = versions.withColumns({"_versions": F.count("*").over(booking), "_confirmed": F.max(confirmed).over(booking)}).filter("_confirmed")
    agreed = (F.col("_versions") == 1) & ~F.isnan("price")
    rows = rows.select("hotel_id", F.trunc("check_in", "month").alias("month"), "currency", F.when(agreed, F.col("price")).alias("_price"),
                       agreed.cast("int").alias("_agreed"), F.when(~agreed, F.col("booking_id")).alias("_disputed"))
    groups = rows.groupingSets([["hotel_id", "month", "currency"], ["month", "currency"], ["currency"]], "hotel_id", "month", "currency").agg(
        F.grouping_id().alias("_level"), F.sum("_agreed").cast("bigint").alias("n_bookings"),
        F.coalesce(F.sum("_price"), F.lit(0.0)).alias("revenue"), F.count_distinct("_disputed").alias("n_disputed"))
    level = F.when(F.col("_level") == 0, "hotel").when(F.col("_level") == 4, "month").otherwise("total")
    return groups.select(level.alias("level"), "hotel_id", "month", "currency", "n_bookings", "revenue", "n_disputed")


def first_landings(landed: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """The rows of every landed file at its earliest arrival, without files whose name is in ``taken``."""
    first = landed.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    if taken is not None:
        first = first.join(taken.select("file_name").distinct(), "file_name", "left_anti")
    return landed.join(bounded_broadcast(first), ["file_name", "landed_at"])


def latest_bookings(*states: DataFrame) -> DataFrame:
    """The distinct rows of every booking's latest arrival: the booking columns, landed_at and n_versions.

    Each state has the booking columns and landed_at, NULL for rows older than any file. A result is such
    a state too, so arrivals can be taken in one after the other.
    """
    columns = [*BOOKINGS.raw_schema.names, "landed_at"]
    rows = states[0].select(columns)
    for state in states[1:]:
        rows = rows.union(state.select(columns))
    booking = Window.partitionBy("booking_id")
    latest = rows.distinct().withColumn("_latest", F.max("landed_at").over(booking)).filter(F.col("landed_at").eqNullSafe(F.col("_latest")))
    return latest.drop("_latest").withColumn("n_versions", F.count("*").over(booking))
