"""Words of whole texts as 64-bit numbers, an Arrow batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Documents are handled in chunks, so memory follows the largest document
and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
FOLLOWING = 2

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# For tokens, ASCII marks separate words as white space does.
_MARK = np.array([not chr(i).isalnum() for i in range(128)] + [False] * 128)
# Characters of scripts that write words without spaces between them, and marks beyond ASCII, by code point.
_FEW, _MANY, _STOP = 1, 2, 3  # letters of a small alphabet, ideographs and the like, marks and spaces
_KIND = np.zeros(1 << 21, np.uint8)
for _kind, _spans in {
    _FEW: [(0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x1B00, 0x1B7F), (0x3031, 0x312F), (0x31F0, 0x31FF), (0xA980, 0xA9DF),
           (0xAA60, 0xAADF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F)],
    _MANY: [(0x2E80, 0x2FFF), (0x3005, 0x3007), (0x3021, 0x302F), (0x3190, 0x31EF), (0x3200, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
    _STOP: [(0x2000, 0x200B), (0x2010, 0x205F), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F),
            (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)],
}.items():
    for _from, _to in _spans:
        _KIND[_from:_to + 1] = _kind
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two sequences written one after the other, from the hashes of both."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, extended when a span needs more."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, size, 1 << 64))])
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """Words of some documents: document i has words first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of all texts
    first: np.ndarray
    start: np.ndarray  # of each word in data
    end: np.ndarray
    few: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # words that are a letter of a script without spaces

    def telling(self, hashes: np.ndarray) -> np.ndarray:
        """The words' hashes, but a letter of a script without spaces counts with the next FOLLOWING words of
        its document: alone it comes in any text."""
        if not len(self.few):
            return hashes
        out = hashes.copy()
        last = self.first[np.searchsorted(self.first, self.few, "right")]
        for ahead in range(1, FOLLOWING + 1):
            after = np.where(self.few + ahead < last, hashes[np.minimum(self.few + ahead, len(hashes) - 1)], np.uint64(0))
            out[self.few] = join_hashes(out[self.few], after)
        return out

    def hashes(self, lower: bool = False, most: int | None = None) -> np.ndarray:
        """A number per word; lower: A-Z count as a-z; most: only so many first bytes count."""
        out = np.empty(len(self.start), np.uint64)
        last = self.end if most is None else np.minimum(self.end, self.start + most)
        at = 0
        while at < len(out):
            begin = int(self.start[at])
            stop = max(at + 1, int(np.searchsorted(self.end, begin + CHUNK_BYTES, "right")))
            span = self.data[begin:int(self.end[stop - 1])]
            up, down = _powers.get(len(span) + 1)
            total = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(((_LOWER[span] if lower else span) + np.uint64(1)) * up[:len(span)], out=total[1:])
            start, end = self.start[at:stop] - begin, last[at:stop] - begin
            out[at:stop] = (total[end] - total[start]) * down[start]
            at = stop
        return mix(out)

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters with a kind begin and end in UTF-8 text, and their kinds."""
    at = np.flatnonzero(data >= 0xE0)
    lead, *more = (data[np.minimum(at + i, len(data) - 1)].astype(np.int64) for i in range(4))
    second, third, fourth = (x & 63 for x in more)
    code = np.where(lead < 0xF0, (lead & 15) << 12 | second << 6 | third, (lead & 7) << 18 | second << 12 | third << 6 | fourth)
    kind = _KIND[code]
    found = kind > 0
    at = at[found]
    return at, np.minimum(at + np.where(lead[found] < 0xF0, 3, 4), len(data)), kind[found]


def split_words(texts: pa.Array, marks: bool = False, characters: bool = False) -> Words:
    """Words of a binary or string column; a null has none. marks: ASCII marks end words too. characters: so do
    other marks, and in scripts without spaces every character is a word."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer if buffer is not None else b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~(_MARK if marks else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin = kind = np.zeros(0, np.int64)
    if characters and len(data):
        begin, stop, kind = _wide_characters(data)
        edge[begin] = edge[stop] = True
        for i in range(3):
            inside[np.minimum(begin[kind == _STOP] + i, len(data) - 1)] = False
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~after))
    return Words(data, np.searchsorted(start, offsets), start, end, np.searchsorted(start, begin[kind == _FEW]))


def chunks(batch: pa.RecordBatch, text: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `most` bytes of text each, one document at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(size, done + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A number for every n words in a row, from the numbers of the words."""
    if n == 1 or len(hashes) < n:
        return hashes if n == 1 else hashes[:0]
    half = n // 2
    left = sequence_hashes(hashes, half)
    right = left if n == 2 * half else sequence_hashes(hashes, n - half)
    count = len(hashes) - n + 1
    return join_hashes(left[:count], right[half:half + count])


def sliding(values: np.ndarray, n: int, choose: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every n values in a row."""
    if n == 1 or len(values) < n:
        return values if n == 1 else values[:0]
    half = n // 2
    left = sliding(values, half, choose)
    right = left if n == 2 * half else sliding(values, n - half, choose)
    count = len(values) - n + 1
    return choose(left[:count], right[half:half + count])
