"""Stretches of text that repeat with a period, such as looping model output or pasted separators.

Whether a text repeats with period q at some place is asked on a grid whose step grows with q, so
that all questions about n words number about n log n. Each is answered by how far the text reads
the same from two places. Only the suffixes that start at a difference cover are sorted for that:
any two places reach such suffixes together after a few words, and from there the smallest common
prefix between neighbours in sorted order tells the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.words import chunks, mix, sequence_hashes, split_words

LEAST_WORDS = 6  # of a run
LEAST_PERIODS = 4
GRID_BATCH = 1 << 21  # places that are compared in one go

# Every difference modulo PERIOD occurs between two members of the cover.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

_PAIRS = {(b - a) % PERIOD: a for a in COVER for b in COVER}
# Words from place i until i and i + d both lie in the cover, by d and i modulo PERIOD.
_SHIFT = np.array([[(_PAIRS[d] - i) % PERIOD for i in range(PERIOD)] for d in range(PERIOD)])
_CLASS = np.full(PERIOD, -1)
_CLASS[list(COVER)] = np.arange(len(COVER))

RUNS = "array<struct<start: long, length: long, period: long>>"


class CommonExtensions:
    """How many symbols are the same from two places on. The last symbol must occur nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        ends = mix(np.arange(PERIOD, dtype=np.uint64) + np.uint64(1 << 60))
        blocks = sequence_hashes(np.concatenate([symbols, ends]), PERIOD)
        places = [np.arange(c, len(symbols), PERIOD) for c in COVER]
        self.first = np.concatenate([[0], np.cumsum([len(p) for p in places])])
        # Suffixes are sorted by their blocks of PERIOD symbols, twice as many in each round.
        ranks = [np.unique(blocks[np.concatenate(places)], return_inverse=True)[1]]
        count, step = len(ranks[0]), 1
        while count and ranks[-1].max() + 1 < count:
            after = ranks[-1][np.minimum(np.arange(count) + step, count - 1)]
            ranks.append(np.unique(ranks[-1] * count + after, return_inverse=True)[1])
            step *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        common = np.zeros(max(count - 1, 0), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            a, b = (np.minimum(side + common, count - 1) for side in (order[:-1], order[1:]))
            common += (ranks[level][a] == ranks[level][b]).astype(np.int32) << level
        # Smallest values of 1, 2, 4... neighbours in a row.
        self.lowest = [common]
        while 2 << (len(self.lowest) - 1) <= len(common):
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols are the same, comparing `most` at most."""
        same, at, left = np.zeros(len(i), np.int64), 0, np.flatnonzero(most > 0)
        while len(left):
            left = left[self.symbols[i[left] + at] == self.symbols[j[left] + at]]
            at += 1
            same[left] = at
            left = left[most[left] > at]
        return same

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many whole blocks are the same from two places in the cover."""
        a, b = (self.rank[self.first[_CLASS[x % PERIOD]] + x // PERIOD] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(i), np.int64)
        for one in np.unique(level).tolist():
            here = level == one
            row = self.lowest[one]
            out[here] = np.minimum(row[low[here]], row[high[here] - (1 << one)])
        return out

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For pairs of different places."""
        shift = _SHIFT[(j - i) % PERIOD, i % PERIOD]
        same = self._compared(i, j, shift)
        on = np.flatnonzero(same == shift)
        a, b = i[on] + shift[on], j[on] + shift[on]
        whole = PERIOD * self._blocks(a, b)
        same[on] += whole + self._compared(a + whole, b + whole, np.full(len(on), PERIOD))
        return same


def _grids(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, places in them and the periods to try there; every run has such a place."""
    size = np.diff(first)
    periods = np.where(size >= LEAST_WORDS, size // LEAST_PERIODS, 0)
    document = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(document)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # The words of a run that are followed by the same word a period later are at least so many.
    step = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    count = -(-(size[document] - period) // step)
    total = np.cumsum(count)
    at = 0
    while at < len(count):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + GRID_BATCH, "right")))
        n = count[at:stop]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        owner = np.repeat(document[at:stop], n)
        yield owner, first[owner] + nth * np.repeat(step[at:stop], n), np.repeat(period[at:stop], n)
        at = stop


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, end and period of every run, in this order. Document i has words first[i] to first[i + 1].

    A run goes on as long as its period lasts, for LEAST_WORDS words and LEAST_PERIODS periods at
    least; its period is the smallest that it has.
    """
    # A symbol that occurs once stands before every document and at the end.
    symbols = np.insert(words, first, mix(np.arange(len(first), dtype=np.uint64) + np.uint64(1 << 61)))
    last = len(symbols) - 1
    extensions = None
    found = []
    for document, place, period in _grids(first):
        at = place + document + 1
        same = np.flatnonzero(symbols[at] == symbols[at + period])
        if not len(same):
            continue
        document, at, period = document[same], at[same], period[same]
        onward, backward = extensions = extensions or (CommonExtensions(symbols), CommonExtensions(symbols[::-1]))
        end = at + period + onward.lengths(at, at + period)
        start = at + 1 - backward.lengths(last - at - period, last - at)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([document, start - document - 1, end - document - 1, period])[:, long])
    document, start, end, period = np.concatenate(found or [np.zeros((4, 0), np.int64)], axis=1)
    order = np.lexsort([period, end, start])
    # The same stretch repeats with multiples of its period too, and each may have been met more than once.
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0)
    order = order[new]
    order = order[np.lexsort([period[order], start[order]])]
    return document[order], start[order], end[order], period[order]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, runs (start, length and period in words, by start and period) and text.

    A run is a stretch of at least LEAST_WORDS words that repeats a shorter one LEAST_PERIODS times or
    more and ends where a neighbouring word would break the period. The text keeps only the first period
    of every run, with words joined by single spaces. A text that is null, empty or all white space has no
    runs and becomes empty. Rows are judged one by one: repeated rows and null doc_ids are kept as they
    are, other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                first = words.first.astype(np.int64)
                document, start, end, period = find_runs(words.hashes(), first)
                edges = np.zeros(first[-1] + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                stays = np.cumsum(edges) == 0
                texts = []
                for i, text in enumerate(part.column("text").cast(pa.large_binary())):
                    kept = stays[first[i]:first[i + 1]]
                    texts.append(b" ".join(compress((text.as_py() or b"").split(), kept.tolist())).decode())
                fields = [pa.array(x) for x in (start - first[document], end - start, period)]
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(part.num_rows + 1)), pa.int32()),
                                                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.record_batch([part.column("doc_id"), runs, pa.array(texts, pa.string())], names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        map_arrow, search, f"doc_id long, runs {RUNS}, text string")
