"""Removal of repeated passages, with a count-min sketch as prefilter.

Every window of words has an anchor: the smallest hash among its half-length sequences. Equal
windows have equal anchors, so an anchor comes at least as often as any window it stands for.
A first pass counts anchors in a sketch per partition and merges the sketches. A second pass
looks at windows whose anchor may be repeated, and groups those exactly. Neighbouring windows
mostly share an anchor, so that a repeated passage travels in a few runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.words import Words, chunks, mix, sequence_hashes, sliding, split_words

WINDOW = 20
SKETCH_ROWS, BLOCK_BITS = 2, 16
LEAST_BITS, MOST_BITS = 27, 30  # 2^27 to 2^30 cells in each row: 32 to 256 MB sent to every Python worker
ANCHOR_BYTES = 32  # of text for each anchor, about
HELD_ANCHORS = 1 << 22  # in a partition's sketch before it is handed on
TEXT_BYTES = 1 << 22  # texts whose windows are compared before any shuffle
GROUP_WINDOWS = 1 << 20  # windows compared exactly in one group, about

_WINDOWS = (np.uint64, np.uint32, np.int64, np.uint32)  # hash, second hash, document, first word
_RUNS = (np.int64, np.uint32, np.uint32)  # document, first window, number of windows


def _pack(columns: tuple[np.ndarray, ...], kinds: tuple) -> bytes:
    return b"".join(c.astype(k).tobytes() for c, k in zip(columns, kinds))


def _unpack(data: bytes, kinds: tuple) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        out.append(np.frombuffer(data, kind, n, at))
        at += n * size
    return out


def anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window its anchor, 0 for one that crosses into another document; and every anchor once
    for each place where it stands."""
    half = max(window // 2, 1)
    places = sequence_hashes(hashes, half)
    per_window = sliding(places, window - half + 1, np.minimum).copy()
    document = words.document()
    per_window[document[:len(per_window)] != document[window - 1:]] = 0
    edge = np.zeros(window - half, np.uint64)
    used = places == sliding(np.concatenate([edge, per_window, edge]), window - half + 1, np.maximum)[:len(places)]
    return per_window, places[used & (places != 0)]


def row_bits(text_bytes: int) -> int:
    """The sketch's cells a row, as a power of two: four for each anchor, within the bounds.

    Where MOST_BITS binds, more windows than the repeated ones go on to the exact comparison.
    """
    return min(max((4 * text_bytes // ANCHOR_BYTES).bit_length(), LEAST_BITS), MOST_BITS)


def _cells(values: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each value in every row of the sketch."""
    shift = np.uint64(64 - bits)
    return np.stack([(mix(values + np.uint64(row)) >> shift) + np.uint64(row << bits) for row in range(SKETCH_ROWS)])


def repeated_cells(docs: DataFrame, window: int, cell_bits: int = LEAST_BITS) -> tuple[np.ndarray, int]:
    """A bit per cell of the merged sketch, set if its count is over 1; and the number of windows."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, windows = [], 0, 0

        def handed_on() -> pa.RecordBatch:
            cells = np.sort(_cells(np.concatenate(held), cell_bits).ravel())
            # A third occurrence says nothing new.
            cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]
            block = cells >> np.uint64(BLOCK_BITS)
            begin = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            low = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint16)
            return pa.record_batch([pa.array(block[begin].astype(np.int32)), pa.array([x.tobytes() for x in np.split(low, begin[1:])]),
                                    pa.array([windows] + [0] * (len(begin) - 1), pa.int64())], names=["block", "cells", "windows"])

        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                per_window, found = anchors(words, words.hashes(), window)
                windows += int(np.count_nonzero(per_window))
                if len(found):
                    held.append(found)
                    size += len(found)
                if size >= HELD_ANCHORS:
                    yield handed_on()
                    held, size, windows = [], 0, 0
        if held:
            yield handed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        windows: dict[int, int] = {}
        for batch in batches:
            for block, cells, found in zip(batch.column("block").to_pylist(), batch.column("cells"), batch.column("windows").to_pylist()):
                windows[block] = windows.get(block, 0) + found
                count = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                more = np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=1 << BLOCK_BITS)
                np.minimum(count + more, 2, out=count, casting="unsafe")
        for block, count in counts.items():
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([np.packbits(count > 1).tobytes()]),
                                   pa.array([windows[block]], pa.int64())], names=["block", "bits", "windows"])

    merged = docs.select("text").transform(map_arrow, sketch, "block int, cells binary, windows long").repartition("block").transform(
        map_arrow, merge, "block int, bits binary, windows long")
    bits, windows = np.zeros(SKETCH_ROWS << cell_bits >> 3, np.uint8), 0
    size = 1 << BLOCK_BITS >> 3
    for row in merged.toLocalIterator():  # 256 MB in all at most
        bits[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
        windows += row["windows"]
    return bits, windows


def _later(hash_: np.ndarray, check: np.ndarray, document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of windows that puts equal ones together; and which, in that order, also start earlier."""
    order = np.lexsort((start, document, check, hash_))
    hash_, check, document, start = (c[order] for c in (hash_, check, document, start))
    new = np.ones(len(order), bool)
    new[1:] = (hash_[1:] != hash_[:-1]) | (check[1:] != check[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    # A repeated row of the same document starts at the same place, not earlier.
    return order, (document != document[first]) | (start != start[first])


def _runs(document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as runs of neighbours."""
    order = np.lexsort((start, document))
    document, start = document[order], start[order].astype(np.int64)
    new = np.ones(len(order), bool)
    new[1:] = (document[1:] != document[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    return document[first], start[first], start[last] - start[first] + 1 if len(first) else start


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows (doc_id, first, windows) that also start earlier in the corpus.

    Each window that may be repeated is compared within its part of the texts first; only the
    earliest of equal ones goes on to its group.
    """
    cell_bits = row_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    bits, windows = repeated_cells(docs, window, cell_bits)
    sketch = docs.sparkSession.sparkContext.broadcast(bits)
    groups = windows // GROUP_WINDOWS + 1

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, most=TEXT_BYTES):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                anchor = anchors(words, hashes, window)[0]
                cells = _cells(anchor, cell_bits)
                bit = np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)
                maybe = ((sketch.value[cells >> np.uint64(3)] >> bit) & 1).all(axis=0)
                at = np.flatnonzero(maybe & (anchor != 0))
                if not len(at):
                    continue
                second = sequence_hashes(mix(hashes), window)[at] >> np.uint64(32)
                owner = words.document()[at]
                columns = [sequence_hashes(hashes, window)[at], second, part.column("doc_id").to_numpy()[owner], at - words.first[owner]]
                order, later = _later(*columns)
                columns = [c[order] for c in columns]
                group = (mix(anchor[at][order]) % np.uint64(groups)).astype(np.int32)
                runs = _runs(columns[2][later], columns[3][later])
                by_group = np.flatnonzero(~later)[np.argsort(group[~later], kind="stable")]
                cuts = np.flatnonzero(np.diff(group[by_group])) + 1
                sets = np.split(by_group, cuts)
                yield pa.record_batch([
                    pa.array([int(group[x[0]]) for x in sets] + [int(hashes[0] % np.uint64(groups))], pa.int32()),
                    pa.array([_pack([c[x] for c in columns], _WINDOWS) for x in sets] + [b""]),
                    pa.array([b""] * len(sets) + [_pack(runs, _RUNS)])], names=["group", "windows", "runs"])

    def compare(group: pa.Table) -> pa.Table:
        parts = [_unpack(x.as_py(), _WINDOWS) for x in group.column("windows")]
        hash_, check, document, start = (np.concatenate(c) for c in zip(*parts))
        order, later = _later(hash_, check, document, start)
        found = [_runs(document[order][later], start[order][later])]
        found += [_unpack(x.as_py(), _RUNS) for x in group.column("runs")]
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], names=["doc_id", "first", "windows"])

    return docs.transform(map_arrow, candidates, "group int, windows binary, runs binary").groupBy("group").applyInArrow(
        compare, "doc_id long, first long, windows long")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of docs: doc_id, text without repeated passages, n_words and n_removed.

    A window is `window` words in a row of one document. A word goes if a window that covers it
    also starts earlier in the corpus: in a document with a smaller doc_id, or earlier in the same
    one. Windows are judged on the input. What stays is joined by single spaces; null texts become
    empty. Rows that repeat a doc_id have to repeat its text and are one document. Rows without a
    doc_id are left out of the comparison and keep all words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = repeated_runs(docs.filter("doc_id is not null and text is not null"), window)
    per_document = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts, counts, removed = [], [], []
                for text, found in zip(part.column("text"), part.column("runs")):
                    words = (text.as_py() or "").encode().split()
                    gone = 0
                    if found.is_valid:
                        first, windows = (found.values.field(i).to_numpy() for i in (0, 1))
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, first, 1)
                        np.add.at(edges, first + windows + window - 1, -1)
                        stays = np.cumsum(edges[:-1]) == 0
                        gone = len(words) - int(np.count_nonzero(stays))
                        words_left = compress(words, stays.tolist())
                    else:
                        words_left = words
                    texts.append(b" ".join(words_left).decode())
                    counts.append(len(words))
                    removed.append(gone)
                yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return docs.join(per_document, "doc_id", "left").transform(map_arrow, clean, "doc_id long, text string, n_words long, n_removed long")
