"""Near duplicates by MinHash bands and odd sketches, confirmed on full shingle sets.

Documents with equal shingle sets are one from the start. For the rest, a band of MinHash
samples brings similar documents into one bucket. Each document also folds its samples into an
odd sketch: a bitmap in which every sample flips a bit, so that the bits in which two sketches
differ tell how many samples differ. Within a bucket the most similar pairs that hold it together
are checked on the full sets first. Only where a bucket still falls into several components are
all pairs between these checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.components import connected_components
from lodgeline.llm.prefilter import likely_among
from lodgeline.llm.storage import stored
from lodgeline.llm.words import chunks, join_hashes, mix, sequence_hashes, split_words

BANDS, BAND_SAMPLES = 28, 5  # at a similarity of 0.8, one pair in 70,000 shares no band
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
MARGIN = 0.15  # four standard errors of the estimated similarity
BLOCK = 2048  # documents of a bucket that are compared in one go

_random = np.random.default_rng(2)
_FACTORS = _random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if they share `percent` % of their distinct shingles of `words` words."""

    words: int = 5
    percent: int = 80

    @property
    def most_bits(self) -> int:
        """Differing sketch bits of a pair at the similarity less the margin."""
        different = 2 * SAMPLES * (1 - self.percent / 100 + MARGIN)
        return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * different / SKETCH_BITS))))

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text its distinct shingles as numbers; a shorter text is one shingle, if it has words."""
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    shingles = sequence_hashes(hashes, n)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            out.append(np.unique(shingles[a:b - n + 1]))
        elif b > a:
            whole = hashes[a:a + 1]
            for i in range(a + 1, b):
                whole = join_hashes(whole, hashes[i:i + 1])
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(lowest, (short[at:at + 512, None] * _FACTORS + _TERMS).min(axis=0), out=lowest)
    return lowest


def odd_sketch(lowest: np.ndarray) -> np.ndarray:
    """Every sample flips one bit."""
    bit = mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) + lowest) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1)


def signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row of docs: doc_id, size and digest of its shingle set, band keys and odd sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                digests, bands, sketches, sizes = [], [], [], []
                for found in shingle_sets(part.column("text"), similarity.words):
                    lowest = samples(found)
                    rows = lowest.reshape(BANDS, BAND_SAMPLES).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for column in rows.T:
                        key = join_hashes(key, column)
                    sizes.append(len(found))
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                    bands.append(key.astype(np.int64) if len(found) else key[:0].astype(np.int64))
                    sketches.append(odd_sketch(lowest).tobytes())
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                      names=["doc_id", "size", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").transform(map_arrow, sign, "doc_id long, size long, digest binary, bands array<long>, sketch binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by bucket and block, in tables of whole groups, with the groups' bounds."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        group = rows.column("key").to_numpy(), rows.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(group[0]) != 0) | (np.diff(group[1]) != 0)) + 1
        if len(cuts):
            yield rows.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            rows = rows.slice(cuts[-1])
        held = rows
    if held and len(held):
        yield held, np.array([0, len(held)])


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), SKETCH_BITS // 64)


def _distance(sketch: np.ndarray, size: np.ndarray, one: int, others: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Differing bits between one document and others; more than SKETCH_BITS if they can't be linked."""
    bits = np.bitwise_count(sketch[others] ^ sketch[one]).sum(axis=1, dtype=np.int64)
    small, large = np.minimum(size[others], size[one]), np.maximum(size[others], size[one])
    return np.where((bits <= similarity.most_bits) & (100 * small >= similarity.percent * large), bits, SKETCH_BITS + 1)


def closest_pairs(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs of most similar sketches that hold each block of a bucket together."""
    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _groups(batches):
            ids, size, sketch = rows.column("id").to_numpy(), rows.column("size").to_numpy(), _sketches(rows.column("sketch"))
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                # Grow a tree from the first document, always by the nearest one outside.
                left = np.arange(a + 1, b)
                near = np.full(len(left), SKETCH_BITS + 1)
                link = np.full(len(left), a)
                last = a
                while len(left):
                    distance = _distance(sketch, size, last, left, similarity)
                    closer = distance < near
                    near, link = np.where(closer, distance, near), np.where(closer, last, link)
                    at = int(near.argmin())
                    last = int(left[at])
                    if near[at] <= SKETCH_BITS:
                        found.append((ids[link[at]], ids[last]))
                    left, near, link = (np.delete(x, at) for x in (left, near, link))
            yield _pairs(found)

    return entries.transform(map_arrow, span, "a long, b long").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
    return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def _meetings(rows: pa.Table, bounds: np.ndarray, similarity: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """Visitors with those documents of their block, from other components, that they may be linked to.

    Two documents that share several buckets meet only in the first of these.
    """
    size, sketch = rows.column("size").to_numpy(), _sketches(rows.column("sketch"))
    bands = np.frombuffer(b"".join(rows.column("bands").to_pylist()), np.uint32).reshape(len(rows), BANDS)
    component, visits, band = (rows.column(c).to_numpy() for c in ("component", "visits", "band"))
    for a, b in zip(bounds[:-1], bounds[1:]):
        here = a + np.flatnonzero(~visits[a:b])
        for one in (a + np.flatnonzero(visits[a:b])).tolist():
            others = here[component[here] != component[one]]
            others = others[_distance(sketch, size, one, others, similarity) <= SKETCH_BITS]
            others = others[(bands[others] == bands[one]).argmax(axis=1) == band[one]]
            if len(others):
                yield one, others


def remaining_links(entries: DataFrame, firsts: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """All links (a, b) between different components that share a bucket.

    Every document stands in its own block; those outside the bucket's largest component also visit
    all other blocks, so that each pair of components meets. Documents that meet one they may be
    linked to are brought together again with their texts, and only true links leave the block.
    """
    parts = entries.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    rows = entries.join(parts.filter("components > 1"), "key")
    visitors = rows.filter("component != largest").withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["key", "id", "component"]
    meeting = rows.select(*columns, "block", F.lit(False).alias("visits")).union(
        visitors.select(*columns, F.col("visited").cast("int"), F.lit(True)))
    signed = firsts.select("id", "size", "sketch", F.col("bands").alias("keys"))
    meeting = meeting.join(signed, "id").withColumns({
        "band": (F.array_position("keys", F.col("key")) - 1).cast("int"),
        "bands": F.unhex(F.array_join(F.transform("keys", lambda k: F.substring(F.lpad(F.hex(k), 16, "0"), 9, 8)), ""))}).drop("keys")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _groups(batches):
            met = np.zeros(len(rows), bool)
            for one, others in _meetings(rows, bounds, similarity):
                met[one] = met[others] = True
            yield from rows.filter(pa.array(met)).combine_chunks().to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _groups(batches):
            ids, found = rows.column("id").to_numpy(), []
            sets: dict[int, np.ndarray] = {}
            for one, others in _meetings(rows, bounds, similarity):
                for i in [x for x in (one, *others.tolist()) if ids[x] not in sets]:
                    sets[ids[i]] = shingle_sets(pa.array([rows.column("text")[i].as_py()]), similarity.words)[0]
                found += [(ids[one], ids[i]) for i in others.tolist() if similarity.linked(sets[ids[one]], sets[ids[i]])]
            yield _pairs(found)

    met = stored(_by_block(meeting).transform(map_arrow, meet, meeting.schema), "open-buckets")
    return _by_block(met.join(texts, "id")).transform(map_arrow, link, "a long, b long").distinct()


def _by_block(entries: DataFrame) -> DataFrame:
    return entries.repartition("key", "block").sortWithinPartitions("key", "block")


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text="text_a"):
                sets = zip(*(shingle_sets(part.column(c), similarity.words) for c in ("text_a", "text_b")))
                linked = pa.array([similarity.linked(*x) for x in sets], pa.bool_())
                yield part.select(["a", "b"]).filter(linked)

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return stored(pairs.join(first, "a").join(second, "b").transform(map_arrow, check, "a long, b long"), "confirmed-pairs")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Per row of docs: doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept.

    Letters A-Z count as a-z. A text shorter than a shingle is one shingle; null texts and texts
    without words have none and are linked with nothing. Equal texts are always linked; rows that
    repeat a doc_id share its component. A null doc_id is linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(signatures(docs, similarity), "signatures")
    full = signed.filter("size > 0 and doc_id is not null")
    firsts = full.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("size", "bands", "sketch"), "doc_id").alias("of"))
    firsts = stored(firsts.select("digest", "id", "of.*"), "distinct-sets")

    banded = firsts.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    entries = banded.join(shared, "key").withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).cast("int"))
    entries = stored(entries.join(firsts.select("id", "size", "sketch"), "id").select(
        "key", "block", "blocks", "id", "size", "sketch"), "buckets")

    first_pairs = stored(closest_pairs(_by_block(entries), similarity), "closest-pairs")
    wanted = entries.select(F.col("id").alias("doc_id")).distinct()
    texts = likely_among(docs, wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    texts = stored(texts.select(F.col("doc_id").alias("id"), "text"), "texts-to-compare")
    links = confirmed(first_pairs, texts, similarity)
    components = connected_components(links)

    labelled = entries.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    links = links.union(stored(remaining_links(labelled, firsts, texts, similarity), "remaining-links"))
    components = connected_components(links)

    member = firsts.join(components, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    of = F.when(F.col("size") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return signed.select("doc_id", "size", "digest").join(member, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), of.alias("component_id"), F.col("doc_id").eqNullSafe(of).alias("kept"))
