"""Benchmark passages in a corpus, paraphrases included, by latent semantic retrieval.

Passages of the corpus are TF-IDF vectors of hashed tokens. A randomised singular value
decomposition, summed up over all partitions, gives a small space in which passages and
pieces of benchmark items are compared by cosine. Candidates are then read word by word: the longest common
subsequence has to cover most of an item, or a good part of it together with its ending, where a
question's answer stands. Passages that begin a piece word for word are candidates too, however
little of them it fills; items of a few tokens are found only as exact copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.words import FOLLOWING, Words, chunks, sequence_hashes, split_words

FEATURES, RANK = 1 << 13, 96
STRIDE, STRIDES = 8, 4  # passages of 32 tokens, one every 8
PASSAGE = STRIDE * STRIDES  # also the tokens in a piece of an item, about
COSINE = 0.45
SHORTEST = 8  # tokens of an item that is compared loosely; parts of shorter ones can't be told from chance
COPIED = 0.75  # of an item's tokens in order: a copy
PARAPHRASED, ANSWERED = 0.6, 0.75  # of its tokens, and of those of its ending: a paraphrase
ENDING = 0.25  # of an item
ITEMS, ITEM_BYTES = 10_000, 200  # searched for in one pass over the corpus; a longer item counts as several
BLOCK, SPANS = 512, 64  # rows that stay in a processor's cache


@dataclass
class LatentSpace:
    idf: np.ndarray  # by feature
    basis: np.ndarray  # features by dimensions; in a fitted space all dimensions vary equally over the corpus

    def strides(self, feature: np.ndarray) -> np.ndarray:
        """The summed vectors of each row of features; FEATURES stands for no token."""
        table = np.zeros((FEATURES + 1, self.basis.shape[1]), np.float32)
        table[:-1] = self.idf[:, None] * self.basis
        total = np.empty((len(feature), table.shape[1]), np.float32)
        for at in range(0, len(feature), BLOCK):
            block = feature[at:at + BLOCK]
            part = table[block[:, 0]]
            for column in block.T[1:]:
                part += table[column]
            total[at:at + BLOCK] = part
        return total


def tokens(texts: pa.Array) -> Words:
    return split_words(texts, marks=True, characters=True)


def features(telling: np.ndarray) -> np.ndarray:
    return (telling % np.uint64(FEATURES)).astype(np.int64)


def strides(words: Words, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of every STRIDE tokens of every document, its last row filled up with FEATURES;
    the document of each row, and its first token."""
    counts = -(-np.diff(words.first) // STRIDE)
    document = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = words.first[document] + number * STRIDE
    at = begin[:, None] + np.arange(STRIDE)
    inside = at < words.first[document + 1][:, None]
    return np.where(inside, np.append(feature, FEATURES)[np.minimum(at, len(feature))], FEATURES), document, begin


def passages(by_stride: np.ndarray, document: np.ndarray) -> np.ndarray:
    """The summed vectors of each stride and those after it in the same document, STRIDES in all."""
    total = by_stride.copy()
    for later in range(1, STRIDES):
        total[:-later] += by_stride[later:]
        foreign = np.flatnonzero(document[later:] != document[:-later])
        total[foreign] -= by_stride[foreign + later]
    return total


def _summed(docs: DataFrame, shape: tuple[int, ...], add: Callable[[Words, np.ndarray], None]) -> np.ndarray:
    """Sum an array of this fixed shape over all texts: each partition fills its own, and parts meet by index."""
    rows = shape[0]
    block = max(1, rows // 64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for part in chunks(batch):
                words = tokens(part.column("text"))
                if len(words.start):
                    add(words, total)
        yield pa.record_batch([pa.array(np.arange(0, rows, block), pa.int32()),
                               pa.array([total[i:i + block].tobytes() for i in range(0, rows, block)])], names=["at", "part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column("at").to_pylist(), batch.column("part")):
                sums[at] = sums.get(at, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                              names=["at", "part"])

    kind = "at int, part binary"
    found = {r["at"]: r["part"] for r in docs.select("text").transform(map_arrow, fill, kind).repartition("at").transform(map_arrow, merge, kind).collect()}
    flat = np.concatenate([np.frombuffer(found[i]) for i in sorted(found)]) if found else np.zeros(shape)
    return flat.reshape(shape)


def fit_space(docs: DataFrame, seed: int = 5) -> LatentSpace:
    """Two passes over all texts: passages that hold each feature, then the product of the TF-IDF matrix's
    Gram matrix with random vectors, from which its leading eigenvectors follow (Nystrom's method)."""
    def frequencies(words: Words, total: np.ndarray) -> None:
        passage = np.arange(len(words.start)) // (STRIDE * STRIDES)
        held = np.sort(passage * FEATURES + features(words.telling(words.hashes())))
        total[:, 0] += np.bincount(held[np.diff(held, prepend=-1) > 0] % FEATURES, minlength=FEATURES)

    held = _summed(docs, (FEATURES, 1), frequencies)[:, 0]
    idf = np.log((held.sum() + 1) / (held + 1)).astype(np.float32)
    start = np.random.default_rng(seed).normal(size=(FEATURES, RANK)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(LatentSpace(idf, start))

    def spread(words: Words, total: np.ndarray) -> None:
        """Add the matrix's transpose times the matrix times random vectors, for passages side by side."""
        rows, document, begin = strides(words, features(words.telling(words.hashes())))
        new = np.flatnonzero((begin - words.first[document]) % (STRIDE * STRIDES) == 0)
        by_passage = np.add.reduceat(shared.value.strides(rows), new, axis=0)
        tokens = np.diff(new, append=len(rows)) * STRIDE
        for dimension, values in enumerate(by_passage.T):
            total[:, dimension] += np.bincount(rows.ravel(), np.repeat(values, tokens), FEATURES + 1)[:-1]

    product = idf[:, None] * _summed(docs, (FEATURES, RANK), spread)
    # A small multiple of the identity keeps the factorisation stable; it is taken off the eigenvalues.
    shift = 1e-5 * np.linalg.norm(product) + 1e-30
    product += shift * start
    core = start.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    values = np.maximum(values, 1e-9 * max(values.max(), 1e-30))
    left, spectrum, _ = np.linalg.svd(product @ (vectors / np.sqrt(values)), full_matrices=False)
    deviation = np.sqrt(np.maximum(spectrum ** 2 - shift, 0))
    scale = np.where(deviation > 1e-3 * deviation[0], deviation[0] / np.maximum(deviation, 1e-30), 0)
    return LatentSpace(idf, (left * scale).astype(np.float32))


def common_subsequence(masks: dict[int, int], size: int, other: list[int]) -> int:
    """The longest common subsequence of an item with other tokens: its length is the number of set bits.

    masks: for each token the bits of the places where the item has it.
    """
    everything = (1 << size) - 1
    state = everything
    for token in other:
        matches = state & masks.get(token, 0)
        state = ((state + matches) | (state - matches)) & everything
    return ~state & everything


@dataclass
class Item:
    id: int
    size: int
    masks: dict[int, int]
    feature: np.ndarray  # of each token

    def held_by(self, tokens: list[int]) -> float:
        """The share of the item that a passage has in order, if that makes it a copy or a paraphrase, else 0."""
        present = self.masks.keys() & set(tokens)
        if sum(self.masks[t].bit_count() for t in present) < PARAPHRASED * self.size:
            return 0.0
        overlap = common_subsequence(self.masks, self.size, tokens).bit_count() / self.size
        if overlap >= COPIED:
            return overlap
        ending = max(2, round(self.size * ENDING))
        last = {t: m >> (self.size - ending) for t, m in self.masks.items()}
        answered = common_subsequence(last, ending, tokens).bit_count() / ending
        return overlap if overlap >= PARAPHRASED and answered >= ANSWERED else 0.0


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[0], start[0] + 1, ... of every range, one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def plausible(feature: np.ndarray, first: np.ndarray, last: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
    """Whether the tokens first to last can hold PARAPHRASED of an item's tokens, for each span and its item.

    Tokens are compared by feature: a span that holds enough tokens always passes.
    """
    out = np.empty(len(items), bool)
    for at in range(0, len(items), SPANS):
        group = items[at:at + SPANS]
        length = last[at:at + SPANS] - first[at:at + SPANS]
        held = np.zeros((len(group), FEATURES), bool)
        held[np.repeat(np.arange(len(group)), length), feature[_ranges(first[at:at + SPANS], length)]] = True
        size = np.array([len(item) for item in group])
        present = held[np.repeat(np.arange(len(group)), size), np.concatenate(group)]
        out[at:at + SPANS] = np.add.reduceat(present, np.cumsum(size) - size, dtype=np.int64) >= PARAPHRASED * size
    return out


def pieces(size: int) -> np.ndarray:
    """Where the pieces of an item of so many tokens begin, and its end: each is about as long as a passage."""
    return np.linspace(0, size, max(1, round(size / PASSAGE)) + 1).astype(np.int64)


class Beginnings:
    """Sequences of up to SHORTEST tokens, to be found in texts."""

    def __init__(self, sequences: list[np.ndarray]) -> None:
        self.by_length = []
        lengths = np.array([len(s) for s in sequences], np.int64)
        for length in np.unique(lengths):
            number = np.flatnonzero(lengths == length)
            key = np.array([sequence_hashes(sequences[i], int(length))[0] for i in number], np.uint64)
            order = np.argsort(key)
            likely = np.zeros(1 << 18, bool)
            likely[key & np.uint64(len(likely) - 1)] = True
            self.by_length.append((int(length), key[order], number[order], likely))

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a sequence stands within a document: its first token, and the sequence's number."""
        places, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length, key, number, likely in self.by_length:
            here = sequence_hashes(hashes, length)
            at = np.flatnonzero(likely[here & np.uint64(len(likely) - 1)])
            at = at[at + length <= words.first[np.searchsorted(words.first, at, "right")]]
            low, high = (np.searchsorted(key, here[at], side) for side in ("left", "right"))
            places.append(np.repeat(at, high - low))
            numbers.append(number[_ranges(low, high - low)])
        return np.concatenate(places), np.concatenate(numbers)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]


def telling_items(benchmark: DataFrame) -> DataFrame:
    """The items of SHORTEST tokens and more; shorter ones, such as a single name, occur in any text by chance."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.diff(tokens(batch.column("text")).first) >= SHORTEST))

    return benchmark.transform(map_arrow, keep, benchmark.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it holds.

    Returns doc_id, item_id, cosine (of a passage and the piece of the item that it is most like), overlap
    (share of the whole item's tokens found in order) and first_token, where that passage begins. Case and marks don't count. Null
    texts hold nothing; equal items are each reported. Items under SHORTEST tokens are reported for exact
    copies alone, where the first stands. In scripts without spaces a token is a character.
    Items are searched for about ITEMS at a time, fewer if they are long, each time in all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).filter("text is not null")
    schema = "doc_id long, item_id long, cosine double, overlap double, first_token long"
    count, size = benchmark.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    rounds = -(-max(count, (size or 0) // ITEM_BYTES) // ITEMS)
    if not rounds:
        return spark.createDataFrame([], schema)
    space = space or fit_space(docs)

    def search(rows: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        words = tokens(pa.array([r["text"] for r in rows], pa.string()))
        hashes = words.hashes()
        telling = words.telling(hashes)
        feature = features(telling)
        items, vectors, owners, starts = [], [], [], []
        for row, a, b in zip(rows, words.first[:-1], words.first[1:]):
            if a == b:
                continue
            # The last letters of an item don't have the next ones with them that they have in a text.
            held = np.arange(a, b)
            if b - a >= SHORTEST:
                held = np.setdiff1d(held, words.few[words.few >= b - FOLLOWING])
            masks: dict[int, int] = {}
            for place, token in enumerate(telling[held].tolist()):
                masks[token] = masks.get(token, 0) | 1 << place
            items.append(Item(row["item_id"], len(held), masks, feature[held]))
            cuts = a + pieces(b - a)
            for i, j in zip(cuts[:-1], cuts[1:]):
                vectors.append(space.strides(feature[None, i:j])[0])
                owners.append(len(items) - 1)
                starts.append(hashes[i:min(j, i + SHORTEST)])
        wanted = _unit(np.array(vectors, np.float32).reshape(-1, RANK))
        least = np.array([COSINE if len(s) == SHORTEST else np.inf for s in starts], np.float32)
        shared = spark.sparkContext.broadcast((space, items, wanted, least, np.array(owners, np.int64), Beginnings(starts)))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            space, items, wanted, least, item_of, beginnings = shared.value
            sizes = np.array([item.size for item in items], np.int64)
            rows_at_once = max(1, 4096 * ITEMS // max(ITEMS, len(wanted)))
            for batch in batches:
                for part in chunks(batch):
                    words = tokens(part.column("text"))
                    hashes = words.hashes()
                    if not len(hashes):
                        continue
                    telling = words.telling(hashes)
                    feature = features(telling)
                    rows, document, begin = strides(words, feature)
                    vectors = passages(space.strides(rows), document)
                    found = []

                    def read(row: np.ndarray, piece: np.ndarray, like: np.ndarray) -> None:
                        """Compare whole items with the text around passages that are like a piece of them."""
                        column = item_of[piece]
                        # Passages close together for the size of the item are read as one, for the most similar.
                        step = np.maximum(sizes[column] // (4 * STRIDE), 1) * STRIDE
                        start = words.first[document[row]]
                        near = start + (begin[row] - start) // step * step
                        order = np.lexsort((row, -like, near, column))
                        new = np.ones(len(order), bool)
                        new[1:] = (np.diff(near[order]) != 0) | (np.diff(column[order]) != 0)
                        like, row, column, step, near = (x[order[new]] for x in (like, row, column, step, near))
                        # With room for the rest of the item on both sides.
                        room, owners = sizes[column], document[row]
                        first = np.maximum(words.first[owners], near - room)
                        last = np.minimum(words.first[owners + 1], near + step - STRIDE + PASSAGE + room)
                        for pair in np.flatnonzero(plausible(feature, first, last, [items[j].feature for j in column])):
                            owner, item = owners[pair], items[column[pair]]
                            overlap = item.held_by(telling[first[pair]:last[pair]].tolist())
                            if overlap:
                                found.append((owner, item.id, float(like[pair]), overlap, begin[row[pair]] - words.first[owner]))

                    for at in range(0, len(vectors), rows_at_once):
                        cosine = _unit(vectors[at:at + rows_at_once]) @ wanted.T
                        row, piece = np.nonzero(cosine >= least)
                        read(at + row, piece, cosine[row, piece])
                    token, piece = beginnings.find(words, hashes)
                    row = np.searchsorted(begin, token, "right") - 1
                    short = least[piece] > 1
                    # A short item once for each document.
                    once = np.flatnonzero(short)[np.unique(document[row[short]] * len(wanted) + piece[short], return_index=True)[1]]
                    chosen = np.concatenate([once, np.flatnonzero(~short)])
                    token, row, piece, short = token[chosen], row[chosen], piece[chosen], short[chosen]
                    like = np.einsum("ij,ij->i", _unit(vectors[row]), wanted[piece])
                    read(row[~short], piece[~short], like[~short])
                    for i in np.flatnonzero(short):
                        owner = document[row[i]]
                        found.append((owner, items[item_of[piece[i]]].id, float(like[i]), 1.0, token[i] - words.first[owner]))
                    if found:
                        owner, *columns = map(np.array, zip(*found))
                        yield pa.record_batch([part.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)],
                                              names=["doc_id", "item_id", "cosine", "overlap", "first_token"])
        return scan

    leaks = None
    for number in range(rounds):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number).collect()  # about ITEMS
        found = docs.transform(map_arrow, search(rows), schema)
        leaks = found if leaks is None else leaks.union(found)
    best = F.max(F.struct("overlap", "cosine", -F.col("first_token"))).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.cosine", "best.overlap", (-F.col("best.col3")).alias("first_token"))
