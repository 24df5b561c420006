"""Stays as intervals of nights: from the day of arrival to the day before departure.

Counts over nights come from two events per stay, one where it begins and one where it ends, summed
per day and carried forward. So neither long stays nor busy hotels and customers make a row per night
and booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def confirmed_rows(enriched: DataFrame, *columns: str) -> DataFrame:
    """Confirmed stays of one night and more, repeats included: columns, booking_id, check_in and check_out."""
    return enriched.filter((F.col("status_label") == "CONFIRMED") & (F.col("check_out") > F.col("check_in"))).select(
        *columns, "booking_id", "check_in", "check_out")


def nights_by_booking(stays: DataFrame, key: str) -> DataFrame:
    """(key, booking_id, check_in, check_out) in which the versions of a booking overlap no more."""
    booking = Window.partitionBy(key, "booking_id")
    earlier = booking.orderBy("check_in", "check_out").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("check_in") > F.max("check_out").over(earlier), F.lit(True))
    upto = booking.orderBy("check_in", "check_out").rowsBetween(Window.unboundedPreceding, 0)
    return (stays.withColumn("_begins", begins.cast("int")).withColumn("_part", F.sum("_begins").over(upto))
            .groupBy(key, "booking_id", "_part").agg(F.min("check_in").alias("check_in"), F.max("check_out").alias("check_out"))
            .drop("_part"))


def coverage(stays: DataFrame, key: str, bookings: DataFrame | None = None) -> DataFrame:
    """Per key and day on which something changes: day, bookings covering the night, and the next such day.

    Days on which a stay of ``bookings`` begins have a row even if the count stays the same.
    """
    events = stays.select(key, F.explode(F.array(
        F.struct(F.col("check_in").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("check_out").alias("day"), F.lit(-1).alias("change")))).alias("e")).select(key, "e.*")
    if bookings is not None:
        events = events.union(bookings.select(key, "check_in", F.lit(0)))
    days = Window.partitionBy(key).orderBy("day")
    return events.groupBy(key, "day").agg(F.sum("change").alias("change")).select(
        key, "day", F.sum("change").over(days).alias("covering"), F.lead("day").over(days).alias("next_day"))
