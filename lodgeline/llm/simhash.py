"""Near duplicates by SimHash fingerprints that differ in two bits at most.

A fingerprint is cut into two segments. If two fingerprints differ in two bits at most, one of
these segments differs in one bit at most, so that both have a variant of it in common in which
that bit is a wildcard. Fingerprints meet in an equality join on such variants and are compared
whole. Where a variant is shared by many, its members meet by their neighbours instead: two
fingerprints have a neighbour at one bit in common exactly if they differ in two bits at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.components import connected_components
from lodgeline.llm.storage import stored
from lodgeline.llm.words import chunks

SEED = 42
BITS = 64
SHINGLE_WORDS = 3
MOST_BITS = 2  # that linked fingerprints differ in
BUCKET = 16  # fingerprints that are compared in pairs
SLICE = 1 << 17  # shingles that are hashed in one go

# A segment with one bit as a wildcard: which bit it is, and the other bits of its half.
_VARIANTS = """transform(sequence(0, 63), bit -> shiftleft(cast(bit as bigint), 32)
    | (shiftrightunsigned(fingerprint, if(bit < 32, 0, 32)) & 4294967295L & ~shiftleft(1L, bit % 32)))"""
_NEIGHBOURS = "transform(sequence(0, 64), bit -> if(bit = 64, fingerprint, fingerprint ^ shiftleft(1L, bit)))"


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of a text, repeats included; a shorter text is one shingle."""
    joined = b" ".join(text.lower().split())  # of bytes, only A-Z change
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(joined))
    if len(start) > words:
        start, end = start[:1 - words], end[words - 1:]
    else:
        start, end = start[:1], end[-1:]
    for at in range(0, len(start) if joined else 0, SLICE):
        spans = zip(start[at:at + SLICE].tolist(), end[at:at + SLICE].tolist())
        yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group the bits that are set in over half of its hashes; group i has hashes first[i] to first[i + 1]."""
    size = np.diff(first)
    filled = np.flatnonzero(size)
    out = np.zeros(len(size), np.uint64)
    if len(filled):
        for bit in np.arange(BITS, dtype=np.uint64):
            ones = np.add.reduceat((hashes >> bit) & np.uint64(1), first[filled])
            out[filled] |= (2 * ones > size[filled].astype(np.uint64)).astype(np.uint64) << bit
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id and fingerprint, 64 bits as a long."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = [np.concatenate([*shingle_hashes(text.as_py() or b""), np.zeros(0, np.uint64)])
                         for text in part.column("text").cast(pa.large_binary())]
                first = np.cumsum([0, *map(len, found)])
                bits = majority_bits(np.concatenate(found), first)
                yield pa.record_batch([part.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_arrow, sign, "doc_id long, fingerprint long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in MOST_BITS bits at most; each is such a pair."""
    entries = distinct.select("fingerprint", F.explode(F.expr(_VARIANTS)).alias("variant"))
    shared = entries.groupBy("variant").agg(F.count("*").alias("members")).filter("members > 1")
    # Spark takes the variants for as few as the fingerprints, a 64th of them, and would gather them on the driver.
    entries = stored(entries.join(shared.hint("merge"), "variant"), "shared-variants")

    buckets = entries.filter(F.col("members") <= BUCKET).groupBy("variant").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    pairs = buckets.select("all", F.explode("all").alias("a")).select("a", F.explode(F.filter(
        "all", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= MOST_BITS))).alias("b"))

    # At most BITS + 1 fingerprints have a neighbour in common, and all of them are linked.
    crowded = entries.filter(F.col("members") > BUCKET).select("fingerprint").distinct()
    balls = crowded.select("fingerprint", F.explode(F.expr(_NEIGHBOURS)).alias("neighbour")).groupBy("neighbour").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("all")).filter(F.size("all") > 1)
    stars = balls.select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, BITS)).alias("b"))
    return pairs.union(stars).distinct()


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, fingerprint and component_id, the smallest doc_id reachable by links.

    Letters A-Z count as a-z. A text shorter than a shingle is one shingle; null texts and texts without
    words have fingerprint 0, which is linked like any other. Equal fingerprints are always linked. Rows
    that repeat a doc_id are judged one by one; a null doc_id belongs to the component of its fingerprint,
    and a component without any doc_id has none. Other columns are ignored.
    """
    signed = stored(fingerprints(docs), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct), "fingerprint-links")
    linked = connected_components(links)
    members = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return signed.join(members.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
