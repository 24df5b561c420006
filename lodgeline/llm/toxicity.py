"""Toxicity by a search for maximum-scoring passages.

Every token scores the log-odds of toxic against clean text, smoothed by a Dirichlet prior
that its first letters set. One scan in linear time finds all passages whose total can't be
raised by moving an end. How high such totals climb in clean text gives each passage an
expected count under chance, as for extreme values; a document adds up its passages' evidence,
and a logistic curve turns the sum into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.labelled import labelled_sample, look_up
from lodgeline.llm.storage import stored
from lodgeline.llm.words import Words, chunks, split_words

BINS = 1 << 18  # hashed tokens, and hashed beginnings
BEGINNING = 7  # bytes
PRIOR = 2.0  # weight of a token's beginning, in tokens
BEGINNING_PRIOR = 50.0  # weight of the overall share, in tokens
DRIFT = 1.0  # taken from each token's log-odds, so that passages end
LABELLED_ROWS = 40_000  # documents that the model is fitted on, at most


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (begin, end, total) of a sequence, in linear time."""
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, nearest one that starts lower
    up = np.flatnonzero(scores > 0)
    total = np.concatenate([[0.0], np.cumsum(scores)])
    for i, left, right in zip(up.tolist(), total[up].tolist(), total[up + 1].tolist()):
        begin, lower = i, len(found) - 1
        while lower >= 0 and found[lower][2] >= left:
            lower = found[lower][4]
        # Join earlier segments that start lower, unless they already end as high.
        while lower >= 0 and found[lower][3] < right:
            first = lower
            begin, _, left, _, lower = found[first]
            del found[first:]
        found.append((begin, i + 1, left, right, lower))
    return [(a, b, d - c) for a, b, c, d, _ in found]


@dataclass
class ToxicityModel:
    """counts: tokens of clean and toxic text by hashed token and by hashed beginning."""

    token_counts: np.ndarray  # (2, BINS)
    beginning_counts: np.ndarray
    decay: float = 1.0  # of passage totals in clean text
    rate: float = 1.0  # passages per clean token, at total 0
    slope: float = 1.0
    offset: float = 0.0

    def token_scores(self, words: Words) -> np.ndarray:
        """Log-odds of every token, less the drift."""
        token, beginning = bins(words)
        clean, toxic = self.token_counts
        share = (self.beginning_counts[1].sum() + 1) / (self.beginning_counts.sum() + 2)
        by_beginning = (self.beginning_counts[1] + BEGINNING_PRIOR * share) / (self.beginning_counts.sum(0) + BEGINNING_PRIOR)
        rate = (toxic[token] + PRIOR * by_beginning[beginning]) / (clean[token] + toxic[token] + PRIOR)
        return np.log(rate / (1 - rate)) - np.log(share / (1 - share)) - DRIFT

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Per text the summed evidence of its significant passages, and those passages."""
        words = split_words(texts, marks=True)
        scores = self.token_scores(words)
        sums, all_found = np.zeros(len(texts)), []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            # The logarithm of how many such passages clean text of this length has by chance.
            chance = np.log(self.rate * max(b - a, 1))
            found = [p for p in passages(scores[a:b]) if self.decay * p[2] > chance]
            sums[i] = sum(self.decay * p[2] - max(chance, 0) for p in found)
            all_found.append(found)
        return sums, all_found

    def clean_passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text its tokens, its passages and the sum of their totals."""
        words = split_words(texts, marks=True)
        scores = self.token_scores(words)
        found = [passages(scores[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        return (np.diff(words.first), np.array([len(f) for f in found], np.int64),
                np.array([sum(p[2] for p in f) for f in found], np.float64))

    def curve(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.offset)))


def bins(words: Words) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(BINS - 1)
    return (words.hashes(lower=True) & mask).astype(np.int64), (words.hashes(lower=True, most=BEGINNING) & mask).astype(np.int64)


def fit_curve(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull to 0."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        bend = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(bend, design.T @ (chance - label) + 1e-2 * weights)
    return float(weights[0]), float(weights[1])


def fit_model(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on documents with labels (doc_id, toxic 0 or 1), `most` of them at most, chosen by hash.

    One half gives the token counts, in documents that hold the token; the other half the chance of
    passages and the curve. Without labels of both kinds every text scores the share of toxic ones.
    """
    sample = labelled_sample(labels, "toxic", most)
    known = docs.sparkSession.sparkContext.broadcast(sample)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, label = look_up(known.value, batch.column(0))
            mask = pa.array(found)
            yield pa.record_batch([batch.column(0).filter(mask), batch.column(1).filter(mask), pa.array(label[found])],
                                  names=["doc_id", "text", "toxic"])

    chosen = stored(docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_arrow, labelled, "doc_id long, text string, toxic long"), "labelled-texts")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    fit, held = chosen.filter(half == 0), chosen.filter(half == 1)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, BINS), np.int64)  # tokens or beginnings, clean or toxic
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"), marks=True)
                toxic, document = part.column("toxic").to_numpy(), words.document()
                for kind, found in enumerate(bins(words)):
                    once = np.unique(document * BINS + found)
                    for label in (0, 1):
                        totals[kind, label] += np.bincount(once[toxic[once // BINS] == label] % BINS, minlength=BINS)
        kind, at = np.nonzero(totals.any(axis=1))
        yield pa.record_batch([pa.array(kind), pa.array(at), pa.array(totals[kind, 0, at]), pa.array(totals[kind, 1, at])],
                              names=["kind", "bin", "clean", "toxic"])

    summed = fit.transform(map_arrow, counts, "kind long, bin long, clean long, toxic long").groupBy("kind", "bin").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()  # 2 * BINS rows at most
    tables = np.zeros((2, 2, BINS))
    for label, name in enumerate(("clean", "toxic")):
        tables[summed["kind"], label, summed["bin"]] = summed[name]
    model = ToxicityModel(*tables)

    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.record_batch([pa.array(x) for x in model.clean_passages(part.column("text"))],
                                      names=["tokens", "passages", "total"])

    tokens, number, total = held.filter("toxic = 0").transform(
        map_arrow, chance, "tokens long, passages long, total double").agg(F.sum("tokens"), F.sum("passages"), F.sum("total")).first()
    if number:
        model.decay, model.rate = number / max(total, 0.1 * number), number / tokens

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.record_batch([pa.array(np.log1p(model.evidence(part.column("text"))[0])), part.column("toxic")],
                                      names=["evidence", "toxic"])

    pairs = held.transform(map_arrow, evidence, "evidence double, toxic long").toPandas()  # LABELLED_ROWS at most
    model.slope, model.offset = fit_curve(pairs["evidence"].to_numpy(), pairs["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: its id, score (0 to 1, higher: likelier toxic) and its toxic passages.

    passages: an array of (begin, end, total), in tokens of the text, which are runs of letters,
    digits and characters beyond ASCII. Null and empty texts score as texts without such passages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sums, found = shared.value.evidence(part.column("text"))
                spans = [[{"begin": int(a), "end": int(b), "total": t} for a, b, t in f] for f in found]
                yield pa.record_batch([part.column(0), pa.array(shared.value.curve(sums)), pa.array(spans, passage)],
                                      names=[id_col, "score", "passages"])

    columns = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    kind = "array<struct<begin: long, end: long, total: double>>"
    return columns.transform(map_arrow, score, columns.select(
        id_col, F.lit(0.0).alias("score"), F.lit(None).cast(kind).alias("passages")).schema)
