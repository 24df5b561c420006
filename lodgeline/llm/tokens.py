"""Token counts by a public tokenizer, returning lengths only."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.words import chunks

TEXT_BYTES = 1 << 25  # texts handled together
BATCH_CHARS = 1 << 19  # handed to the tokenizer at once
PIECE_CHARS = 1 << 15
OFTEN = 2  # a word met so often in one chunk is encoded by itself, once
REMEMBERED = 1_000_000  # words whose lengths a worker keeps

# A space between two letters. A byte-level tokenizer begins a token at a single space before
# text whatever comes earlier, and no special token has a space inside.
_SAFE_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
# Texts in which some space stands beside other white space or at an end.
_OTHER_SPACES = (r"(?:^|[{0}]) | (?:$|[{0}])".format(
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"))


def pieces(text: str, most: int = PIECE_CHARS) -> list[str]:
    """The text in pieces of about `most` characters, cut only where a token begins anyway."""
    out, at = [], 0
    while len(text) - at > most:
        cut = _SAFE_CUT.search(text, at + most)
        if cut is None:
            break
        out.append(text[at:cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class Counter:
    """Counts tokens of texts; words that come often are encoded once and their length kept."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def encoded(self, texts: list[str]) -> np.ndarray:
        """Lengths of texts, encoded in batches of about equal size."""
        lengths = np.zeros(len(texts), np.int64)
        queue: list[str] = []
        rows: list[int] = []
        size = 0
        for row, text in enumerate(texts):
            for piece in pieces(text):
                queue.append(piece)
                rows.append(row)
                size += len(piece)
            if size >= BATCH_CHARS or row == len(texts) - 1:
                found = self.tokenizer.encode_batch_fast(queue, add_special_tokens=False)
                np.add.at(lengths, rows, [len(x) for x in found])
                queue, rows, size = [], [], 0
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        totals = np.zeros(len(texts), np.int64)
        odd = pc.match_substring_regex(texts, _OTHER_SPACES).to_numpy(zero_copy_only=False)
        totals[odd] = self.encoded(texts.filter(pa.array(odd)).to_pylist())
        if not odd.all():
            totals[~odd] = self._by_words(texts.filter(pa.array(~odd)))
        return totals

    def _by_words(self, texts: pa.Array) -> np.ndarray:
        """Where all spaces are single, a text has as many tokens as its words with the space before each."""
        words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        lengths = np.fromiter((self.known.get(w, -1) for w in distinct), np.int64, len(distinct))
        often = np.flatnonzero((lengths < 0) & (np.bincount(index, minlength=len(distinct)) >= OFTEN))
        lengths[often] = self.encoded([" " + distinct[i] for i in often])
        if len(self.known) + len(often) > REMEMBERED:
            self.known.clear()
        self.known.update((distinct[i], int(lengths[i])) for i in often)

        each = lengths[index]
        each[offsets[:-1]] = -1  # a text's first word has no space before it
        rest = np.flatnonzero(each < 0)
        each[rest] = 0
        before = np.concatenate([[0], np.cumsum(each)])
        totals = before[offsets[1:]] - before[offsets[:-1]]
        cuts = np.searchsorted(rest, offsets)
        left = [distinct[i] for i in index[rest]]
        return totals + self.encoded([" ".join(left[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: its id, n_bytes (UTF-8) and n_tokens.

    tokenizer_json: path of a byte-level BPE file of the ``tokenizers`` library that puts no space
    before a text; the driver reads it and sends it to executors. Tokens are counted without added
    ones; strings of special tokens inside a text count as the library handles them. Null and empty
    texts have 0 tokens; repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(model.value)
        for batch in batches:
            for part in chunks(batch, most=TEXT_BYTES):
                yield pa.record_batch([part.column(0), part.column(2), pa.array(counter.count(part.column(1)))],
                                      names=[id_col, "n_bytes", "n_tokens"])

    text = F.col(f"`{text_col}`")
    columns = docs.select(F.col(f"`{id_col}`").alias(id_col), text.alias("text"),
                          F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return columns.transform(map_arrow, count, columns.select(id_col, "n_bytes", F.col("n_bytes").alias("n_tokens")).schema)
