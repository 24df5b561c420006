"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition of the input makes a run: one entry for each of its distinct texts, sorted
by digest, with the smallest document id and a count. In each round, neighbouring runs are
merged FAN_IN at a time, until one run is left: they are exchanged by digest range, and every task
reads its range in order and folds equal neighbours. The totals then go back down the same tree,
so that no step ever joins more than FAN_IN entries for a text, nor a document with more
than its own run's entry, however many copies the text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.storage import stored

FAN_IN = 16
TEXT_KEY = ["digest", "length", "check"]


def normalised(text: Column) -> Column:
    """Text with each run of white space as one space; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after normalising white space. An entry stands for
    a text only if SHA-256, byte length and a second hash all agree, at every level. Null texts
    equal empty ones. Rows that repeat an id and its text are one document: all get the same
    answer. A null id is never the smallest of a group with other ids. Other columns of docs
    don't matter and aren't read.
    """
    text = normalised(F.col(f"`{text_col}`"))
    leaves = stored(
        docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
            .select("id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("length"),
                    F.xxhash64("text").alias("check"), F.spark_partition_id().alias("run")),
        "digests")
    last_run = leaves.agg(F.max("run")).first()[0] or 0

    levels = [stored(first_runs(leaves), "digest-runs")]
    while last_run > 0:
        last_run //= FAN_IN
        levels.append(stored(merged_runs(levels[-1]), "digest-runs"))

    totals = levels.pop()
    while levels:
        below = levels.pop().select("run", *TEXT_KEY).withColumn("above", F.floor(F.col("run") / FAN_IN).cast("int"))
        totals = (below.join(totals.withColumnRenamed("run", "above"), ["above", *TEXT_KEY])
                       .select("run", *TEXT_KEY, "keep_id", "copies"))
    return leaves.join(totals, ["run", *TEXT_KEY]).select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def first_runs(leaves: DataFrame) -> DataFrame:
    """One entry per run and text; copies within a partition are counted before they leave it."""
    entries = leaves.groupBy("run", *TEXT_KEY).agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))
    return entries.sortWithinPartitions("run", *TEXT_KEY)


def merged_runs(runs: DataFrame) -> DataFrame:
    """Every FAN_IN neighbouring runs as one, again sorted and with one entry per text."""
    ordered = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                   .repartitionByRange("run", "digest").sortWithinPartitions("run", *TEXT_KEY))
    # The smallest id is kept as a struct, which Spark aggregates in sort order rather than in a hash table.
    smallest = F.min(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id")))["keep_id"]
    return ordered.groupBy("run", *TEXT_KEY).agg(smallest.alias("keep_id"), F.sum("copies").alias("copies"))
