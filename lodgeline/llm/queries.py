"""The operators over the corpus tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm import (decontamination, exact_dedup, html_text, mixing, near_dedup, passage_dedup, phrases, quality,
                            repetition, sharding, simhash, tokens, toxicity)
from lodgeline.llm.storage import read_table, stored
from lodgeline.operators.joins import bounded_broadcast

SHARDS = [f"shard-{i:03d}" for i in range(64)]
TOKEN_LIMIT = 512


def exact_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document with the document that stays for its text, and how many share it."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, source_root, "documents"))


def token_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the limit of a training sequence."""
    docs = read_table(spark, source_root, "documents")
    counts = tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shard_placement(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document with the shard that it belongs to."""
    return sharding.assign_shards(read_table(spark, source_root, "documents"), SHARDS)


def source_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """How many words of every document the mix takes and for which output shards, beside its size and its source's target."""
    docs = read_table(spark, source_root, "documents")
    sizes = stored(docs.select(F.col("doc_id").alias("row"), "source", mixing.word_count(F.col("text")).alias("size")),
                   "document-sizes")
    targets, mixed = mixing.mix_sources(sizes)
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    targets = targets.withColumnRenamed("source", "of")
    return sizes.join(bounded_broadcast(targets), sizes["source"].eqNullSafe(targets["of"])).join(taken, "row", "left").select(
        F.col("row").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shards")


def page_texts(spark: SparkSession, source_root: str) -> DataFrame:
    """The main text of every web page, with its length."""
    texts = html_text.extract_main_text(read_table(spark, source_root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, source_root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of labels."""
    docs = read_table(spark, source_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_model(docs, read_table(spark, source_root, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_selection(spark: SparkSession, source_root: str) -> DataFrame:
    """Which documents importance resampling keeps, with their weights."""
    return quality.select_quality(read_table(spark, source_root, "documents"), read_table(spark, source_root, "labels"))


def passage_removal(spark: SparkSession, source_root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that come earlier too, as a digest."""
    cleaned = passage_dedup.remove_repeated_passages(read_table(spark, source_root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """The group of near copies of every document, by distinct pairs of neighbouring words."""
    return near_dedup.near_duplicates(read_table(spark, source_root, "documents"), near_dedup.Similarity(words=2))


def benchmark_leaks(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(read_table(spark, source_root, "documents"), read_table(spark, source_root, "benchmark"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return repetition.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def fingerprint_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that it is linked to."""
    groups = simhash.simhash_groups(read_table(spark, source_root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, source_root: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than by chance."""
    return phrases.collocations(read_table(spark, source_root, "documents"))
