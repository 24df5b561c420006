"""Stable placement of documents on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table. The shards
take turns, each claiming the next slot of its order that is still free, until the table is
full. Shards so get equal parts of the table, within one slot, and few slots change owner when
a shard is added or removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it. size: a prime, above the number of shards."""
    if not 0 < len(shards) < size or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, at least one and fewer than slots")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    following = [int.from_bytes(s[:8], "big") % size for s in seeds]
    step = [int.from_bytes(s[8:16], "big") % (size - 1) + 1 for s in seeds]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(min(len(shards), free)):
            slot = following[shard]
            while owner[slot] >= 0:
                slot = (slot + step[shard]) % size
            owner[slot] = shard
            following[shard] = (slot + step[shard]) % size
            free -= 1
    return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of slot and shard: TABLE_SIZE small rows, whatever the corpus."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard")).select(
        "slot", F.col("shard").cast("int").alias("shard"))


def assign_shards(docs: DataFrame, shards: list[str], key: Column | None = None, size: int = TABLE_SIZE) -> DataFrame:
    """docs with a column shard, the index of each row's shard in shards.

    key: what places a row, by default its doc_id; equal keys share a shard, null keys too. To
    spread rows that share a key, give a key with more columns, such as xxhash64(source, doc_id).
    An existing column shard is replaced; rows, repeated ones too, stay as they are.
    """
    key = F.xxhash64("doc_id") if key is None else key
    table = lookup_table(docs.sparkSession, shards, size).select(
        F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    placed = docs.withColumn("__slot", F.pmod(key, F.lit(size)).cast("int")).join(F.broadcast(table), "__slot", "left")
    return placed.withColumn("shard", F.col("__shard")).drop("__slot", "__shard")
