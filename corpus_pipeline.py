"""From raw documents to a sharded training mix, in five stages.

Each stage is a function of (spark, docs, source_root): it takes what the stage before kept and
returns a DataFrame. ``run`` writes every stage's result as Parquet below ``spark.checkpoint.dir``
and reads it again, so that each stage starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.llm import decontamination, mixing, near_dedup, quality, sharding
from lodgeline.llm.queries import SHARDS
from lodgeline.llm.storage import read_table, stored


def keep_quality(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that importance resampling rejects. Rows that share a doc_id go or stay together; without one they stay."""
    chosen = quality.select_quality(docs, read_table(spark, source_root, "labels"))
    return docs.join(chosen.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id, by shingles of five words.

    Null texts and texts without words are nobody's copy and stay.
    """
    others = near_dedup.near_duplicates(docs).filter("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, unless it is so short that it says nothing.

    Null and empty texts hold none and stay.
    """
    items = decontamination.telling_items(read_table(spark, source_root, "benchmark"))
    leaks = decontamination.find_leaks(docs, items)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """The documents as the mix takes them: one row for each pass that takes words of a document.

    A null source is a source of its own; documents without words are not taken.
    """
    return mixing.mixed_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Add each row's shard, which depends on its doc_id alone, also where that is null or repeated."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, source_root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, source_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_root), name.replace(" ", "-"))
    return docs
