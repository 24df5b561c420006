"""Work that has to stay small or spread out while tables grow."""

from pyspark.sql import functions as F

from lodgeline.operators.stays import nights_by_booking
from lodgeline.plans import reports
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.streaming import landing
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS


def test_stays_of_a_busy_customer_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(reports, "STAYS_PER_TASK", 100, raising=False)
    sizes = []

    def watched(stays, key):
        sizes.extend(r["count"] for r in stays.groupBy(F.spark_partition_id().alias("task")).count().collect())
        return nights_by_booking(stays, key)

    monkeypatch.setattr(reports, "nights_by_booking", watched)
    # Made-up bookings: all belong to customer 42, who never goes home.
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int") % 100)
    enriched = spark.range(1000).select(
        F.col("id").alias("booking_id"), F.lit(42).cast("bigint").alias("customer_id"), (F.col("id") % 7).alias("hotel_id"),
        day.alias("check_in"), F.date_add(day, 1).alias("check_out"), F.lit("CONFIRMED").alias("status_label")).repartition(4, "customer_id")
    trips = reports.customer_trips(enriched).collect()
    assert [(r.n_bookings, r.n_hotels, r.double_nights) for r in trips] == [(1000, 7, 100)]
    assert sum(sizes) == 1000 and max(sizes) < 300


def test_a_landing_batch_joins_only_customers_that_it_books_for(spark, scratch, monkeypatch):
    joined = []

    def watched(bookings, customers, *args, **options):
        joined.extend(sorted(r.customer_id for r in customers.select("customer_id").collect()))
        return enrich_bookings(bookings, customers, *args, **options)

    monkeypatch.setattr(landing, "enrich_bookings", watched)
    # Made-up tables: 500 customers, two of whom book, and one booking of an unknown customer.
    spark.range(500).selectExpr("id AS customer_id", "'a' AS name", "'a@example.com' AS email", "date'2020-01-01' AS signup_date").select(
        [F.col(f.name).cast(f.dataType) for f in CUSTOMERS.clean_schema]).write.parquet(f"{scratch}/customers")
    spark.range(1).selectExpr("5 AS hotel_id", "'h' AS name", "'Oslo' AS city", "578 AS country_code", "4 AS star_rating").select(
        [F.col(f.name).cast(f.dataType) for f in HOTELS.clean_schema]).write.parquet(f"{scratch}/hotels")
    batch = spark.createDataFrame([(1, 7), (2, 7), (3, 9), (4, 900)], "booking_id long, customer_id long").selectExpr(
        "'f' AS file_name", "timestamp'2024-06-01 00:00:00' AS landed_at", "*", "5 AS hotel_id", "'20240601' AS check_in", "'20240603' AS check_out",
        "10.0 AS price", "'EUR' AS currency", "1 AS booking_status").select([F.col(f.name).cast(f.dataType) for f in landing.LANDING_SCHEMA])
    targets = landing.LandingTargets(ledger=f"{scratch}/ledger", enriched=f"{scratch}/enriched",
                                     customers_clean=f"{scratch}/customers", hotels_clean=f"{scratch}/hotels")
    landing.process_landing_batch(batch, 0, targets)
    assert joined == [7, 9]
    assert sorted(r.booking_id for r in spark.read.parquet(landing.batch_folder(targets.enriched, 0)).collect()) == [1, 2, 3]


def test_hotel_columns_join_after_the_shuffle_for_customers(spark):
    frames = [spark.createDataFrame([], spec.clean_schema) for spec in (BOOKINGS, CUSTOMERS, HOTELS)]
    plan = enrich_bookings(*frames)._jdf.queryExecution().sparkPlan().toString()
    last, first = [line for line in plan.splitlines() if "Join" in line]
    assert "hotel_id" in last and "customer_id" in first
