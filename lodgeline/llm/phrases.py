"""Phrases whose words occur together more often than by chance, per language.

Words are ranked by frequency, so that a pair of words is a cell of a square table. The table is
cut into tiles. Tiles with many occurrences, those of the most frequent words, are counted in
place, the others as sorted lists of cells. Pairs that are frequent are ranked in turn and paired
with the word that follows, up to the longest phrases. A phrase can only be frequent if both of
its shorter ends are, so everything else is left out before it is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.storage import stored
from lodgeline.llm.words import Words, chunks, join_hashes, split_words
from lodgeline.operators.joins import bounded_broadcast

LONGEST = 5  # words
LEAST = 100  # occurrences of a phrase
MOST_PHRASES = 2000  # reported per language
NO_LANGUAGE = "und"

RANKED = 1 << 16  # words or phrases with a rank; rarer ones are counted by their hashes
TILE = 1 << 10  # ranks
DENSE = TILE * TILE // 8  # occurrences from which a tile is counted in place
HELD = 1 << 22  # occurrences that a task gathers before it counts them
FILTER_BITS = 1 << 27  # 16 MB, whatever the number of phrases
FILTER_BLOCK = 1 << 15  # bits of one of Spark's bitmaps

# Line ends and .,;:!? end a piece of text, spaces and tabs a word; A-Z count as a-z.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(b".,;:!?\n\v\f\r")] = 10


@dataclass
class _Text:
    """Words of some documents: a number for each and its piece of text."""

    words: Words
    symbols: np.ndarray
    piece: np.ndarray
    language: np.ndarray  # of each document, as an index of languages
    languages: list[str]


def _read(part: pa.RecordBatch) -> _Text:
    texts = part.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    folded = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_FOLD[data])]
    words = split_words(pa.Array.from_buffers(pa.large_binary(), len(texts), folded))
    ends = np.concatenate([[0], np.cumsum(words.data == 10)])
    document = words.document()
    coded = part.column("lang").fill_null(NO_LANGUAGE).dictionary_encode()
    languages = coded.dictionary.to_pylist()
    names = np.array([xxhash.xxh3_64_intdigest(x) for x in languages], np.uint64)
    language = coded.indices.to_numpy()
    symbols = join_hashes(names[language][document], words.hashes()) if len(document) else words.hashes()
    return _Text(words, symbols, ends[words.start] + document, language, languages)


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word (lang, phrase) with its number n and its symbol."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                text = _read(part)
                symbols, at, n = np.unique(text.symbols, return_index=True, return_counts=True)
                spans = zip(text.words.start[at].tolist(), text.words.end[at].tolist())
                data = text.words.data.tobytes()
                owner = text.words.document()[at]
                yield pa.record_batch([pa.array([text.languages[i] for i in text.language[owner]], pa.string()),
                                       pa.array([data[a:b].decode() for a, b in spans], pa.string()),
                                       pa.array(symbols.view(np.int64)), pa.array(n)], names=["lang", "phrase", "symbol", "n"])

    counted = docs.select(F.col("lang").cast("string").alias("lang"), "text").transform(
        map_arrow, count, "lang string, phrase string, symbol long, n long")
    return counted.groupBy("lang", "phrase").agg(F.min("symbol").alias("symbol"), F.sum("n").alias("n"))


class Ranking:
    """Frequent phrases of one length: the most frequent ones by rank, the others by a filter that lets a few more pass."""

    def __init__(self, phrases: DataFrame) -> None:
        top = phrases.select("symbol", "n").orderBy(F.desc("n"), "symbol").limit(RANKED).toPandas()
        self.symbols = top["symbol"].to_numpy(np.int64).view(np.uint64)  # by rank
        self.order = np.argsort(self.symbols)
        self.sorted = self.symbols[self.order]
        bit = F.col("symbol").bitwiseAND(F.lit(FILTER_BITS - 1))
        found = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / FILTER_BLOCK).alias("block")).agg(
            F.bitmap_construct_agg(F.col("bit") % FILTER_BLOCK).alias("bits"))
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for row in found.toLocalIterator():  # FILTER_BITS in all
            at = row["block"] * FILTER_BLOCK // 8
            self.bits[at:at + FILTER_BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)

    def may_hold(self, symbols: np.ndarray) -> np.ndarray:
        bit = symbols & np.uint64(FILTER_BITS - 1)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The rank of each symbol, RANKED if it has none."""
        if not len(self.sorted):
            return np.full(len(symbols), RANKED)
        at = np.minimum(np.searchsorted(self.sorted, symbols), len(self.sorted) - 1)
        return np.where(self.sorted[at] == symbols, self.order[at], RANKED)


def _counted(left: np.ndarray, right: np.ndarray, rows: Ranking, columns: Ranking) -> Iterator[pa.RecordBatch]:
    """How often each pair of symbols occurs."""
    def batch(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], names=["left", "right", "n"])

    row, column = rows.ranks(left), columns.ranks(right)
    ranked = (row < RANKED) & (column < RANKED)
    across = RANKED // TILE
    row, column = row[ranked], column[ranked]
    tile = row // TILE * across + column // TILE
    dense = np.bincount(tile, minlength=across * across) >= DENSE
    for one in np.flatnonzero(dense).tolist():
        here = tile == one
        count = np.bincount(row[here] % TILE * TILE + column[here] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(count)
        yield batch(rows.symbols[one // across * TILE + cell // TILE], columns.symbols[one % across * TILE + cell % TILE], count[cell])
    sparse = ~dense[tile]
    cell, count = np.unique(row[sparse] * RANKED + column[sparse], return_counts=True)
    yield batch(rows.symbols[cell // RANKED], columns.symbols[cell % RANKED], count)
    left, right = left[~ranked], right[~ranked]
    if len(left):
        _, at, count = np.unique(join_hashes(left, right), return_index=True, return_counts=True)
        yield batch(left[at], right[at], count)


def longer_phrases(docs: DataFrame, shorter: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """Frequent phrases of `size` words (lang, phrase, symbol, n), from those with a word less."""
    context = docs.sparkSession.sparkContext
    rows = Ranking(shorter)
    shared = context.broadcast((rows, rows if size == 2 else Ranking(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in chunks(batch):
                text = _read(part)
                total = len(text.symbols) - size + 1
                if total < 1:
                    continue
                start = text.symbols
                for i in range(1, size - 1):
                    start = join_hashes(start[:-1], text.symbols[i:])
                frequent = rows.may_hold(start)
                at = np.flatnonzero(frequent[:total] & frequent[1:total + 1] & (text.piece[:total] == text.piece[size - 1:]))
                held.append((start[at], text.symbols[at + size - 1]))
                if sum(len(x) for x, _ in held) >= HELD:
                    yield from _counted(*map(np.concatenate, zip(*held)), rows, columns)
                    held = []
        if held:
            yield from _counted(*map(np.concatenate, zip(*held)), rows, columns)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.record_batch([*batch.columns, pa.array(join_hashes(left, right).view(np.int64))], names=[*batch.schema.names, "symbol"])

    counted = docs.select(F.col("lang").cast("string").alias("lang"), "text").transform(map_arrow, count, "left long, right long, n long")
    frequent = counted.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST)
    named = frequent.transform(map_arrow, name, "left long, right long, n long, symbol long")
    first = shorter.select("lang", F.col("phrase").alias("first"), F.col("symbol").alias("left"))
    last = words.select(F.col("phrase").alias("last"), F.col("symbol").alias("right"))
    return named.join(first, "left").join(last, "right").select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "symbol", "n")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of two words and more (lang, phrase, a, l, r, n, score) that no longer phrase stands for.

    phrases: all frequent ones with their number n, single words included; totals: words per language.
    A phrase cut in two scores 1000 a n / (l r), rounded down, with a, l and r as the numbers of the
    whole and of both parts. The cut with the lowest score counts, of equal ones the first.
    """
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).filter(F.size("words") > 1).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.size("words").alias("size"), F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    cuts = stored(cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]), "phrase-cuts")

    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({exact('a')} * {exact('n')}) * 1000BD div ({exact('l')} * {exact('r')})")
    scored = cuts.join(bounded_broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # A phrase that never occurs outside a longer one says no more than that; one word longer is enough to look at.
    ends = cuts.filter("cut = 1 and size > 2").select("lang", F.col("tail").alias("phrase"), "a").union(
        cuts.filter("cut = size - 1 and size > 2").select("lang", F.col("head").alias("phrase"), "a"))
    longer = ends.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    return scored.join(longer, ["lang", "phrase"], "left").filter("inside is null or inside < a").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(docs: DataFrame, most: int = MOST_PHRASES) -> DataFrame:
    """The best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to LONGEST words of one piece of text and occur LEAST times at least; see
    ``score_phrases`` for the numbers. A null language counts as NO_LANGUAGE; null and empty texts have no
    words; repeated rows count as often as they occur; equal scores go by a and then by the phrase. Languages
    without frequent phrases have no rows. Other columns are ignored.
    """
    counted = stored(word_counts(docs), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(counted.filter(F.col("n") >= LEAST), "frequent-words")
    levels = [words]
    for size in range(2, LONGEST + 1):
        levels.append(stored(longer_phrases(docs, levels[-1], words, size), "frequent-phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    scored = stored(score_phrases(phrases, totals), "scored-phrases")

    # A language is ranked in parts first, so that no task has to sort all of its phrases.
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
