"""Seeded defect planting: set a column in exactly N seed-chosen row occurrences.

Rows are ranked by a 64-bit hash of the seed and the whole row, so the choice depends
only on the input multiset and the seed, never on partitioning. Everything is
distributed, whatever N is:

* the boundary hash (the N-th smallest) is found by histogram refinement: one grouped
  count over 4,096 hash buckets at a time narrows the search to one bucket, whose rows are then
  few enough for a top-k; no task ever holds more than a bounded number of candidates;
* chosen rows are ranked, when a rank is needed, by range-partitioning them on the hash,
  numbering rows inside each sorted partition and adding per-partition offsets; the
  numbered rows are written to the shared folder first, so the numbering is fixed;
* rows tied on the boundary hash are identical copies; they are regenerated with
  ``spark.range``, so even a huge group of copies is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators.multiset import null_safe
from lodgeline.session import new_run_dir

_MASK = 0x7FFFFFFFFFFFFFFF

# Dates to plant, each malformed in its own way: no leap day, month 0, a digit short, a trailing space,
# the year last, and nothing at all.
BAD_DATES = ("20210229", "20220011", "2020123", "20191105 ", "07122021", "")
_BUCKET_BITS = 12
# Candidate rows a single top-k may keep per task; above it the histogram narrows first.
TOP_K_LIMIT = 1_000_000
# Chosen rows per range partition when ranking.
RANK_ROWS_PER_PARTITION = 1_000_000


def row_hash(df: DataFrame, seed: int, salt: str = "") -> Column:
    """Non-negative 64-bit hash of the seed, a salt and every column of the row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *null_safe(df.columns)).bitwiseAND(
        F.lit(_MASK))


def nth_smallest(hashed: DataFrame, n: int, col: str = "_h") -> int | None:
    """The n-th smallest value of ``col`` counting repeats (n >= 1), or the largest if fewer rows."""
    lo, hi, need = 0, 1 << 63, n
    in_scope: int | None = None
    while True:
        cond = F.col(col) >= F.lit(lo)
        if hi < (1 << 63):
            cond = cond & (F.col(col) < F.lit(hi))
        scope = hashed.filter(cond)
        if in_scope is not None and (in_scope <= TOP_K_LIMIT or hi - lo <= 1):
            row = scope.select(col).orderBy(col).limit(need).agg(F.max(col).alias("t")).first()
            return None if row["t"] is None else int(row["t"])
        shift = max(0, (hi - lo - 1).bit_length() - _BUCKET_BITS)
        hist = (scope.groupBy(F.shiftright(F.col(col) - F.lit(lo), shift).alias("b"))
                .agg(F.count(F.lit(1)).alias("c")).collect())
        if not hist:
            return None
        cum = 0
        chosen_b, chosen_c = None, None
        for r in sorted(hist, key=lambda r: r["b"]):
            if cum + r["c"] >= need:
                chosen_b, chosen_c = int(r["b"]), int(r["c"])
                break
            cum += r["c"]
        if chosen_b is None:
            # Fewer rows than n: the boundary is the largest value.
            row = hashed.agg(F.max(col).alias("t")).first()
            return int(row["t"])
        need -= cum
        lo, hi = lo + (chosen_b << shift), min(hi, lo + ((chosen_b + 1) << shift))
        in_scope = chosen_c


def ranked(rows: DataFrame, order: Sequence[str], n_rows: int, spark: SparkSession) -> DataFrame:
    """``rows`` with ``_rank``: 0-based position in ``order``, computed without a global window."""
    parts = max(1, -(-n_rows // RANK_ROWS_PER_PARTITION))
    # Identical rows share every ordering value; a per-row tiebreaker spreads a large group of
    # copies over several range partitions. Which copy gets which rank cannot change the
    # result, and the numbering is frozen by writing it before use.
    order = [*order, "_tie"]
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    numbered = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    path = f"{new_run_dir(spark, 'rank')}/numbered"
    numbered.write.mode("overwrite").parquet(path)
    fixed = spark.read.parquet(path)
    sizes = sorted((int(r["_pid"]), int(r["c"])) for r in fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("c"))
                   .collect())
    offsets, running = [], 0
    for pid, c in sizes:
        offsets.append((pid, running))
        running += c
    offset_map = F.create_map(*[x for pid, off in offsets for x in (F.lit(pid), F.lit(off))]) if offsets else None
    if offset_map is None:
        return fixed.withColumn("_rank", F.lit(None).cast("bigint")).drop("_pid", "_local", "_tie")
    return (fixed.withColumn("_rank", F.try_element_at(offset_map, F.col("_pid")) + F.col("_local"))
            .drop("_pid", "_local", "_tie"))


def _assign(df: DataFrame, n: int, seed: int, salt: str, changed, needs_rank: bool = False) -> DataFrame:
    """Apply ``changed(rank_col) -> {column: Column}`` to exactly min(n, rows) occurrences.

    ``rank_col`` numbers the chosen occurrences from 0 in hash order.
    """
    cols = df.columns
    if n <= 0:
        return df
    spark: SparkSession = df.sparkSession
    hashed = df.withColumn("_h", row_hash(df, seed, salt))
    t = nth_smallest(hashed, n)
    if t is None:
        return df
    # One scan: rows below the boundary, copies on it, and one of those copies.
    on_t = F.col("_h") == t
    stats = hashed.agg(F.count_if(F.col("_h") < t).alias("below"), F.count_if(on_t).alias("at"),
                       F.first(F.when(on_t, F.struct(*[F.col(f"`{c}`") for c in cols])), ignorenulls=True)
                       .alias("rep")).first()
    below, at, rep = int(stats["below"]), int(stats["at"]), stats["rep"]
    take_at = min(n - below, at)

    def apply(frame: DataFrame, upd: dict, when: Column | None = None) -> DataFrame:
        out = []
        for c in cols:
            if c in upd:
                out.append((F.when(when, upd[c]).otherwise(F.col(f"`{c}`")) if when is not None else upd[c]).alias(c))
            else:
                out.append(F.col(f"`{c}`"))
        return frame.select(*out)

    chosen = hashed.filter(F.col("_h") < t)
    if needs_rank:
        chosen = ranked(chosen, ["_h", *cols], below, spark)
    else:
        chosen = chosen.withColumn("_rank", F.lit(None).cast("bigint"))
    below_out = apply(chosen, changed(F.col("_rank")))
    rest = hashed.filter(F.col("_h") > t).select(*[F.col(f"`{c}`") for c in cols])

    # Boundary copies: identical rows, regenerated in parallel from one representative.
    gen = spark.range(at).select(*[F.lit(rep[c]).cast(df.schema[c].dataType).alias(c) for c in cols],
                                 (F.col("id") + F.lit(below)).alias("_rank"), F.col("id").alias("_i"))
    at_out = apply(gen, changed(F.col("_rank")), F.col("_i") < F.lit(take_at))
    return rest.unionByName(below_out).unionByName(at_out)


def inject_values(df: DataFrame, column: str, value, n: int, seed: int) -> DataFrame:
    """Set ``column`` to ``value`` (NULL when None) in exactly min(n, rows) row occurrences."""
    dtype = df.schema[column].dataType
    return _assign(df, n, seed, f"inject:{column}", lambda rank: {column: F.lit(value).cast(dtype)})


def inject_malformed(df: DataFrame, column: str, values: Sequence[str], n: int, seed: int) -> DataFrame:
    """Overwrite ``column`` in min(n, rows) occurrences with ``values`` taken in turn (i mod len)."""
    arr = F.array(*[F.lit(v) for v in values])
    return _assign(df, n, seed, f"malformed:{column}",
                   lambda rank: {column: F.element_at(arr, (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))},
                   needs_rank=True)
