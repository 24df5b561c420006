"""Audits of the routing rules: what is lost, what is rejected twice, how rows split."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import is_unparseable_date, parse_date, stay_days
from lodgeline.functions.labels import status_label
from lodgeline.functions.numbers import ratio_or_null
from lodgeline.operators import multiset
from lodgeline.operators.multiset import null_safe
from lodgeline.operators.joins import bounded_broadcast
from lodgeline.operators.profile import null_profile
from lodgeline.operators.rules import keep_valid_condition, route_flags
from lodgeline.plans.cleaning import routing_counts, unrouted_frame
from lodgeline.tables import SPECS, TABLE_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unrouted_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, source_key, reason) for every row in neither output, repeats kept."""
    return _union([unrouted_frame(sources[t], SPECS[t]) for t in TABLE_ORDER])


def routing_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table; input = clean + rejected + unrouted, records = rejected + two-reason."""
    return _union([routing_counts(sources[t], SPECS[t]) for t in TABLE_ORDER if t in sources])


def multi_reason_rows(sources: Mapping[str, DataFrame], tables=("hotels", "customers")) -> DataFrame:
    """Rows rejected for two reasons at once, with both reasons in alphabetical order."""
    parts = []
    for t in tables:
        spec = SPECS[t]
        _, reasons = route_flags(spec.rules, spec.mode)
        parts.append(sources[t].select(F.col(spec.key).cast("bigint").alias("source_key"), reasons.alias("_r"))
                     .filter(F.size("_r") >= 2)
                     .select(F.lit(t).alias("table_name"), "source_key", F.array_sort("_r").alias("reasons")))
    return _union(parts)


def error_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, source_key, error_reason) for every quarantine record of the three jobs."""
    parts = []
    for t in TABLE_ORDER:
        spec = SPECS[t]
        _, reasons = route_flags(spec.rules, spec.mode)
        parts.append(sources[t].select(F.lit(t).alias("table_name"), F.col(spec.key).cast("bigint").alias("source_key"),
                                       F.explode(reasons).alias("error_reason")))
    return _union(parts)


def error_reason_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and reason: records (repeats included) and distinct source keys."""
    return (error_records(sources).groupBy("table_name", "error_reason")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source_key").alias("distinct_keys"))
            .select("table_name", "error_reason", F.col("records").cast("bigint"),
                    F.col("distinct_keys").cast("bigint")))


def key_reconciliation(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: distinct keys that reach staging, quarantine, both, or neither."""
    parts = []
    for t in TABLE_ORDER:
        spec = SPECS[t]
        is_clean, reasons = route_flags(spec.rules, spec.mode)
        per_key = (sources[t].select(F.col(spec.key).alias("k"), is_clean.alias("c"), (F.size(reasons) > 0).alias("r"))
                   .groupBy("k").agg(F.max("c").alias("c"), F.max("r").alias("r")))
        parts.append(per_key.agg(
            F.count(F.lit(1)).alias("source_keys"), F.count_if("c").alias("clean_keys"),
            F.count_if("r").alias("rejected_keys"), F.count_if(F.col("c") & F.col("r")).alias("both_keys"),
            F.count_if(~F.col("c") & ~F.col("r")).alias("lost_keys"),
        ).select(F.lit(t).alias("table_name"), *[F.col(c).cast("bigint") for c in (
            "source_keys", "clean_keys", "rejected_keys", "both_keys", "lost_keys")]))
    return _union(parts)


def duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    return _union([multiset.duplicate_keys(sources[t], SPECS[t].key, t) for t in TABLE_ORDER])


def repeated_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    return _union([multiset.repeated_rows(sources[t], SPECS[t].key, t) for t in TABLE_ORDER])


def status_labels(bookings: DataFrame) -> DataFrame:
    """Per distinct status code (NULL included): its label and how many rows carry it."""
    return (bookings.groupBy(F.col("booking_status").cast("int").alias("booking_status"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("booking_status", status_label("booking_status").alias("status_label"),
                    F.col("n_rows").cast("bigint")))


# Date columns whose source strings must be exact yyyyMMdd dates.
AUDITED_DATE_COLUMNS = (("customers", "signup_date"), ("bookings", "check_in"), ("bookings", "check_out"))


def date_parse_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct non-NULL string that fails date parsing, per table and column, with its count."""
    parts = []
    for table in dict.fromkeys(t for t, _ in AUDITED_DATE_COLUMNS):
        cols = [c for t, c in AUDITED_DATE_COLUMNS if t == table]
        stacked = sources[table].select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in cols])))
        parts.append(stacked.filter(is_unparseable_date("raw_value"))
                     .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value",
                             F.col("n_rows").cast("bigint")))
    return _union(parts)


def bad_stay_dates(bookings: DataFrame) -> DataFrame:
    """Clean bookings whose stay is unknown (a date did not parse) or not positive."""
    spec = SPECS["bookings"]
    clean = bookings.filter(keep_valid_condition(spec.rules)).select(
        F.col("booking_id").cast("bigint").alias("booking_id"), F.col("check_in").alias("check_in_raw"),
        F.col("check_out").alias("check_out_raw"),
        stay_days(parse_date("check_in"), parse_date("check_out")).alias("stay_duration"))
    problem = (F.when(F.col("stay_duration").isNull(), F.lit("unparsed"))
               .when(F.col("stay_duration") <= 0, F.lit("not_positive")))
    return clean.select("*", problem.alias("problem")).filter(F.col("problem").isNotNull())


# Relative standard deviation asked of the HyperLogLog++ sketch (4,096 registers): a 5% error
# budget is about three standard deviations, and small tables are counted almost exactly.
DISTINCT_ESTIMATE_RSD = 0.02


def distinct_key_estimate(frames: Mapping[str, tuple[DataFrame, str]], rsd: float = DISTINCT_ESTIMATE_RSD) -> DataFrame:
    """Per table: exact row count and a sketch estimate of distinct keys, in one scan each."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"),
                          F.approx_count_distinct(key, rsd).alias("approx")).select(
        F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"), F.col("approx").cast("double").alias(
            "approx_distinct_keys")) for name, (df, key) in frames.items()])


def null_profiles(sources: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of each source table, before cleaning."""
    return _union([null_profile(sources[t], t) for t in TABLE_ORDER])


def row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each source, repeats included."""
    return _union([sources[t].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in TABLE_ORDER if t in sources])


# The booking columns that make up a landing file's content.
LANDING_CONTENT_COLUMNS = ("booking_id", "customer_id", "hotel_id", "check_in", "check_out", "price", "currency",
                           "booking_status")


def repeated_landing_files(landings: DataFrame) -> DataFrame:
    """Landing files whose content equals an earlier file's: (file_name, copy_of, n_rows, delay_seconds).

    A file's content is the multiset of its rows over the booking columns. Files are first
    grouped by an order-independent fingerprint (row count and two 64-bit hash sums), so
    no pair of files is ever compared blindly; each candidate is then proven equal to its
    original by an exact multiset difference of their rows. The original of a group is the
    earliest arrival, ties broken by the smaller name.
    """
    cols = [F.col(c) for c in LANDING_CONTENT_COLUMNS]
    h1 = F.xxhash64(F.lit(1), *null_safe(LANDING_CONTENT_COLUMNS)).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(2), *null_safe(LANDING_CONTENT_COLUMNS)).cast("decimal(38,0)")
    files = landings.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1).alias("s1"), F.sum(h2).alias("s2"))
    first = F.min_by(F.struct("landed_at", "file_name"), F.struct("landed_at", "file_name"))
    originals = files.groupBy("n_rows", "s1", "s2").agg(first.alias("orig"), F.count(F.lit(1)).alias("members"))
    candidates = (files.join(originals.filter(F.col("members") > 1), ["n_rows", "s1", "s2"])
                  .filter(F.col("file_name") != F.col("orig.file_name"))
                  .select("file_name", F.col("orig.file_name").alias("copy_of"), "n_rows",
                          (F.floor((F.unix_micros("landed_at") - F.unix_micros(F.col("orig.landed_at"))) / 1_000_000))
                          .cast("bigint").alias("delay_seconds")))
    # Exact check: rows of each copy count +1 and rows of its original -1 per candidate pair.
    # One row per candidate copy: broadcast when measured small, so landing rows are not shuffled.
    pairs = bounded_broadcast(candidates.select("file_name", "copy_of"))
    as_copy = landings.join(pairs, "file_name").select("file_name", "copy_of", *cols, F.lit(1).alias("_s"))
    as_orig = (landings.withColumnRenamed("file_name", "copy_of").join(pairs, "copy_of")
               .select("file_name", "copy_of", *cols, F.lit(-1).alias("_s")))
    differing = (as_copy.unionByName(as_orig)
                 .groupBy("file_name", "copy_of", *LANDING_CONTENT_COLUMNS).agg(F.sum("_s").alias("_net"))
                 .filter(F.col("_net") != 0).select("file_name").distinct())
    return candidates.join(differing, "file_name", "left_anti")


def booking_key_skew(bookings: DataFrame, top: int = 20) -> DataFrame:
    """The busiest hotels and customers: (dimension, key, n_bookings, share), top ``top`` each.

    Sizes broadcast bounds and skew handling before a migration: a key holding a large
    share of the fact table is what makes one shuffle partition outgrow the others.
    Counts are partial-aggregated per task; only the top rows per dimension are kept.
    """
    total = bookings.count()
    parts = []
    for dim, key in (("hotel", "hotel_id"), ("customer", "customer_id")):
        counts = bookings.groupBy(key).agg(F.count(F.lit(1)).alias("n_bookings"))
        top_keys = counts.orderBy(F.col("n_bookings").desc(), F.col(key)).limit(top)
        parts.append(top_keys.select(
            F.lit(dim).alias("dimension"), F.col(key).cast("bigint").alias("key"),
            F.col("n_bookings").cast("bigint"), ratio_or_null("n_bookings", F.lit(total)).alias("share")))
    return _union(parts)


# Landing files arriving more than this long after the day in their folder name are late.
LATE_AFTER_HOURS = 48


def landing_lateness(landings: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per landing file: its folder day, first arrival, delay in hours, and late / re-upload flags."""
    files = landings.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                              F.count(F.lit(1)).alias("n_rows"))
    folder_day = F.try_to_date(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    delay = (F.unix_micros("landed_at") - F.unix_micros(folder_day.cast("timestamp"))) / F.lit(3_600_000_000)
    return files.select(
        "file_name", folder_day.alias("folder_day"), "landed_at", F.col("n_rows").cast("bigint"),
        delay.alias("delay_hours"), F.coalesce(delay > F.lit(float(late_after_hours)), F.lit(False)).alias("late"),
        F.regexp_extract("file_name", r"([^/]*)$", 1).startswith("upload-").alias("re_upload"))


def currency_variants(bookings: DataFrame) -> DataFrame:
    """Per distinct raw currency value: its canonical form, whether it is canonical, and its rows.

    Currencies are never converted; this shows the spellings (case, spaces) a load keeps.
    """
    canonical = F.upper(F.trim("currency"))
    return (bookings.groupBy("currency").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("currency").alias("raw_value"), canonical.alias("canonical"),
                    F.coalesce(F.col("currency") == canonical, F.lit(False)).alias("is_canonical"),
                    F.col("n_rows").cast("bigint")))


def email_anomalies(customers: DataFrame) -> DataFrame:
    """Counts of customer emails the rules accept but a consumer may not: empty, padded, upper-case, no @."""
    e = F.col("email")
    checks = {
        "empty": e == "",
        "padded": (e != F.trim(e)),
        "upper_case": (e != F.lower(e)),
        "no_at_sign": (e != "") & ~e.contains("@"),
    }
    agg = customers.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(k) for k, c in checks.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("anomaly"), F.col(k).cast("bigint").alias("n_rows")) for k in checks])),
        F.col("_rows").cast("bigint").alias("row_count"))


# Booking columns whose revisions are tracked; the key is booking_id.
REVISED_COLUMNS = ("customer_id", "hotel_id", "check_in", "check_out", "price", "currency", "booking_status")


def booking_revisions(bookings: DataFrame, landings: DataFrame) -> DataFrame:
    """Bookings sent in more than one version across the source and the landed files.

    One row per booking_id whose rows (source rows and landed rows together) differ in some
    column: n_rows, n_versions (distinct whole rows) and changed_columns, the columns that
    hold more than one value (NULL counts as a value; NaN is a value). A column changes
    exactly when its min and max differ or it is NULL in some rows only, so per key the
    state is constant-size and a very frequent key never gathers its values in one place.
    """
    cols = ["booking_id", *REVISED_COLUMNS]
    rows = bookings.select(*cols).unionByName(landings.select(*cols))
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for c in REVISED_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per_key = versions.groupBy("booking_id").agg(*aggs)
    changed = F.filter(F.array(*[
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
               | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_versions"))), F.lit(c))
        for c in REVISED_COLUMNS]), lambda x: x.isNotNull())
    return (per_key.filter(F.col("n_versions") > 1)
            .select(F.col("booking_id").cast("bigint"), F.col("n_rows").cast("bigint"),
                    F.col("n_versions").cast("bigint"), changed.alias("changed_columns")))
