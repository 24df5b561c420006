"""A customer holding a third of all bookings: the star join splits its partition."""

from pyspark.sql import functions as F

from lodgeline.plans.cleaning import clean_frame
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS


def test_hot_customer_partition_is_split(spark):
    n = 60_000
    # Made-up bookings: every third one belongs to customer 42.
    bookings = spark.range(n).select(
        F.col("id").alias("booking_id"),
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") % 5000 + 100).alias("customer_id"),
        (F.col("id") % 50 + 1).alias("hotel_id"),
        F.lit("20240101").alias("check_in"), F.lit("20240105").alias("check_out"),
        F.lit(100.0).alias("price"), F.lit("USD").alias("currency"), F.lit(1).alias("booking_status"))
    customers = spark.range(100, 5100).union(spark.createDataFrame([(42,)], "id bigint")).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id")).alias("name"),
        F.lit("x@example.com").alias("email"), F.lit("20200101").alias("signup_date"))
    hotels = spark.range(1, 51).select(F.col("id").alias("hotel_id"), F.lit("h").alias("name"),
                                       F.lit("Oslo").alias("city"), F.lit(578).alias("country_code"),
                                       F.lit(4).alias("star_rating"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        typed = bookings.select([F.col(f.name).cast(f.dataType) for f in BOOKINGS.raw_schema])
        out = enrich_bookings(clean_frame(typed, BOOKINGS), clean_frame(customers, CUSTOMERS),
                              clean_frame(hotels, HOTELS), broadcast_hotels=True)
        assert len(out.collect()) == n
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
