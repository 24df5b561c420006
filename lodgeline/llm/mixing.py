"""Mixing sources of documents to target weights.

The words of each source are packed into blocks of fixed length. A source fills as many slots
of the mix as its target asks for, pass after pass over its blocks; each pass maps its slots to
blocks by another pseudorandom permutation of their indexes. Every slot falls on an output
shard at random, which draws the source counts of all shards from a multinomial distribution
with the sources' totals held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodgeline.llm.storage import stored
from lodgeline.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24  # of the permutation
STRETCH = 1 << 12  # documents whose sizes are summed up in order within one task, about


@dataclass(frozen=True)
class MixSettings:
    """share: words of the mix over words of all documents; most: passes over a source at most;
    weights: of the sources in order of their names, repeating, the null source last."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    block: int = 256
    shards: int = 64
    seed: int = 17


def word_count(text: Column) -> Column:
    """Words of a text, by counting where one begins; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *key: Column, back: bool = False) -> Column:
    """A pseudorandom permutation of 0 to size - 1 for each key: a swap-or-not shuffle.

    Each round pairs every index with another, and a hash of the pair says whether the two swap.
    With back, the rounds run in reverse, which gives the index that the permutation maps to this one.
    """
    def swap(at: Column, round_: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(round_, *key), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, other), round_, *key) % 2 == 0, other).otherwise(at)

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap)


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Per source: source_size and target words.

    Sources share the mix by weight. One that would pass its limit stops there, and what is over
    is shared again by weight, so the level (words per weight) rises until all is given out. The
    source that reaches its limit at the lowest level comes first.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*map(F.lit, settings.weights))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = sources.withColumn("weight", F.get(weights, place % len(settings.weights))).withColumn(
        "limit", F.col("source_size") * settings.most).withColumn("full_at", F.col("limit") / F.col("weight"))
    everything = W.partitionBy()
    earlier = W.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = settings.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    # The level is right from the first source on that doesn't fill up at it.
    tried = limited.withColumn("level", left / sharing)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return tried.select("source", "source_size",
                        F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def in_order(sizes: DataFrame) -> DataFrame:
    """sizes with `begin`, the words of the same source before each document.

    Each source is summed up stretch by stretch, so that no task needs a whole source.
    """
    stretches = sizes.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(W.partitionBy("source").orderBy("stretch")) - F.col("words")
    starts = stretches.select(F.col("source").alias("of"), "stretch", before.alias("start"))
    within = F.sum("size").over(W.partitionBy("source", "stretch").orderBy("row")) - F.col("size")
    ordered = sizes.withColumn("within", within)
    same = ordered["source"].eqNullSafe(starts["of"]) & (ordered["stretch"] == starts["stretch"])
    return ordered.join(starts, same).select("row", "source", "size", (F.col("start") + F.col("within")).alias("begin"))


def mix_sources(sizes: DataFrame, settings: MixSettings = MixSettings()) -> tuple[DataFrame, DataFrame]:
    """The mix of documents given as (row, source, size): row is unique, size in words.

    Returns the targets (source, source_size, target) and the pieces of the mix: pass number,
    output shard, slot, the document's row, and which of its words the piece takes (from word
    `first`, counted from 0, `words` of them). A source's words in the mix are its target without
    the fraction. Sources may be null; documents without words have no pieces; reruns agree.
    """
    rows = sizes.count()
    stretches = rows // STRETCH + 1
    sizes = sizes.withColumn("stretch", F.pmod(F.xxhash64("row"), F.lit(stretches)))
    targets = stored(source_targets(sizes, settings), "mix-targets")
    length = settings.block

    documents = in_order(sizes.filter("size > 0"))
    blocks = documents.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("size") - 1) / length))))
    start = F.greatest(F.col("begin"), F.col("block") * length)
    stop = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * length)
    pieces = blocks.select("source", "block", "row", (start - F.col("begin")).alias("first"),
                           (stop - start).alias("words"), (start - F.col("block") * length).alias("offset"))

    # A slot for each block and pass. Only a source's last block is short; its slot tells how many
    # words the slots before another one hold.
    key = F.lit(settings.seed), F.col("pass"), F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull()
    passes = F.sequence(F.lit(0).cast("long"), F.floor((F.col("words_wanted") - 1) / F.col("source_size")))
    per_pass = targets.filter("source_size > 0").select(
        "source", "source_size", F.floor("target").alias("words_wanted"),
        F.ceil(F.col("source_size") / length).alias("blocks")).filter("words_wanted > 0").withColumn(
        "pass", F.explode(passes)).withColumn("last_slot", permuted(F.col("blocks") - 1, F.col("blocks"), *key, back=True))
    per_pass = per_pass.withColumnRenamed("source", "of")
    indexes = pieces.filter("offset = 0").select("source", F.col("block").alias("slot"))
    slots = indexes.join(bounded_broadcast(per_pass), indexes["source"].eqNullSafe(per_pass["of"])).drop("of").withColumn(
        "block", permuted(F.col("slot"), F.col("blocks"), *key))
    missing = F.when(F.col("last_slot") < F.col("slot"), F.col("blocks") * length - F.col("source_size")).otherwise(0)
    wanted = F.col("words_wanted") - F.col("pass") * F.col("source_size") - F.col("slot") * length + missing
    chosen = slots.filter(wanted > 0).select(
        F.col("source").alias("of"), F.col("block").alias("at"), "pass", "slot", wanted.alias("wanted"),
        F.pmod(F.xxhash64(F.col("slot"), *key), F.lit(settings.shards)).cast("int").alias("shard"))
    taken = F.least(F.col("words"), F.col("wanted") - F.col("offset"))
    mixed = pieces.join(chosen, pieces["source"].eqNullSafe(chosen["of"]) & (pieces["block"] == chosen["at"])).select(
        "pass", "shard", "slot", "row", "first", taken.alias("words")).filter("words > 0")
    return targets, mixed


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings(), shard_col: str | None = None) -> DataFrame:
    """The rows of docs as the mix takes them, with the same columns.

    A row comes once for each pass that takes words of it. Where a pass takes all, its text is
    unchanged; else the text holds the words taken, in order, joined by single spaces, and n_chars,
    if docs has it, is counted anew. Rows without words aren't in the mix. docs is read twice and has
    to return the same rows; rows that repeat a doc_id are told apart by their other columns, and
    rows alike in all of them are taken together.

    With shard_col, a further column of that name (in place of one that docs has) holds the output
    shard drawn for the row's first words, so that the copies of a document spread over the shards.
    """
    key = F.xxhash64(*(F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in docs.columns))
    keyed = docs.withColumn("__row", key)
    sizes = stored(keyed.groupBy(F.col("__row").alias("row")).agg(F.first("source").alias("source"),
                                                               F.first(word_count(F.col("text"))).alias("size")), "mix-sizes")
    mixed = mix_sources(sizes, settings)[1]
    parts = mixed.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("__parts"),
                                             F.sum("words").alias("__taken"),
                                             F.min_by("shard", "first").alias("__shard")).join(sizes.select("row", "size"), "row")
    whole = F.col("__taken") == F.col("size")
    parts = parts.select(F.col("row").alias("__row"), F.when(~whole, F.col("__parts")).alias("__parts"), "__shard")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    some = F.flatten(F.transform("__parts", lambda p: F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int"))))
    text = F.when(F.col("__parts").isNull(), F.col("text")).otherwise(F.array_join(some, " "))
    taken = keyed.join(parts, "__row").withColumn("text", text)
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    if shard_col is None:
        return taken.select(docs.columns)
    return taken.select(*(f"`{c}`" for c in docs.columns if c != shard_col), F.col("__shard").alias(shard_col))
