"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted, one over documents labelled
good, one over all documents. A document's weight is the ratio of its likelihoods under both.
Documents are then sampled without replacement in proportion to their weights, by adding
Gumbel noise to the logarithms and keeping the k highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.labelled import labelled_sample, look_up
from lodgeline.llm.storage import stored
from lodgeline.llm.words import chunks, join_hashes, split_words

BINS = 10_000
LABELLED_ROWS = 40_000  # good documents that the target model is counted on, at most, and checked on
LOST = 0.005  # share of good documents that may fall below the cut that sets k


@dataclass
class QualityModel:
    log_ratio: np.ndarray  # of target to raw probability, by bin


def ngram_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and bin of every word and every pair of words."""
    words = split_words(texts)
    single, document = words.hashes(), words.document()
    pairs = join_hashes(single[:-1], single[1:])[document[1:] == document[:-1]]
    found = np.concatenate([single, pairs]) % np.uint64(BINS)
    return np.concatenate([document, document[1:][document[1:] == document[:-1]]]), found.astype(np.int64)


def fit_model(docs: DataFrame, good: DataFrame, most: int = LABELLED_ROWS) -> QualityModel:
    """Count both models in one pass: all documents, and those named in good (doc_id).

    If none is named, all weights are 1.
    """
    known = docs.sparkSession.sparkContext.broadcast(labelled_sample(good.withColumn("good", F.lit(1)), "good", most))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BINS), np.int64)
        for batch in batches:
            for part in chunks(batch):
                document, found = ngram_bins(part.column("text"))
                is_good, _ = look_up(known.value, part.column("doc_id"))
                totals[0] += np.bincount(found, minlength=BINS)
                totals[1] += np.bincount(found[is_good[document]], minlength=BINS)
        yield pa.record_batch([pa.array(np.arange(BINS)), *map(pa.array, totals)], names=["bin", "raw", "target"])

    summed = docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_arrow, counts, "bin long, raw long, target long").groupBy("bin").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()  # BINS rows
    raw, target = np.zeros(BINS), np.zeros(BINS)
    raw[summed["bin"]], target[summed["bin"]] = summed["raw"], summed["target"]
    if not target.any():
        return QualityModel(np.zeros(BINS))
    return QualityModel(np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum()))


def log_weights(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of docs: doc_id and log_weight; 0 for null and empty texts."""
    ratio = docs.sparkSession.sparkContext.broadcast(model.log_ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                document, found = ngram_bins(part.column("text"))
                weight = np.bincount(document, ratio.value[found], minlength=part.num_rows)
                yield pa.record_batch([part.column("doc_id"), pa.array(weight, pa.float64())], names=["doc_id", "log_weight"])

    columns = docs.select("doc_id", "text")
    return columns.transform(map_arrow, weigh, columns.select("doc_id", F.lit(0.0).alias("log_weight")).schema)


def kth_highest(rows: DataFrame, key: str, k: int, fetch: int = 10_000) -> float | None:
    """The k-th highest value of a column, by narrowing down a range of values; None if k is 0."""
    if k <= 0:
        return None
    low, high = rows.agg(F.min(key), F.max(key)).first()
    above = 0  # values over the range
    while True:
        width = (high - low) / 1000
        inside = rows.filter(F.col(key).between(low, high))
        if width <= 0 or low + width == low:
            return low
        counts = inside.groupBy(F.least(F.floor((F.col(key) - low) / width), F.lit(999)).alias("bin")).count().collect()
        for bin_, n in sorted(map(tuple, counts), reverse=True):
            if above + n >= k:
                break
            above += n
        step = F.least(F.floor((F.col(key) - low) / width), F.lit(999)) == bin_
        if n <= fetch:
            values = sorted((r[0] for r in inside.filter(step).select(key).collect()), reverse=True)
            return values[k - above - 1]
        low, high = inside.filter(step).agg(F.min(key), F.max(key)).first()


def gumbel(seed: int, *key: Column | str) -> Column:
    """Gumbel noise that depends on the key alone."""
    uniform = (F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.log(-F.log(uniform))


def select_quality(docs: DataFrame, labels: DataFrame, lost: float = LOST, seed: int = 8) -> DataFrame:
    """Per row of docs: doc_id, log_weight, sample_key and kept.

    labels: (doc_id, quality 0 or 1). Half of the good ones, by hash, gives the target model. The
    other half sets the cut under which the share `lost` of good documents falls; k is the number
    of documents not under it, out of all. Documents with equal keys, such as repeated rows, are
    kept or rejected together. Without good labels every document is kept.
    """
    good = labels.filter("quality = 1").select("doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    model = fit_model(docs, good.filter(half == 0))
    weights = stored(log_weights(docs, model).withColumn("sample_key", F.col("log_weight") + gumbel(seed, "doc_id")),
                     "quality-weights")
    cut = weights.join(good.filter(half == 1), "doc_id", "left_semi").agg(F.percentile_approx("log_weight", lost, 10_000)).first()[0]
    k = weights.filter(F.col("log_weight") >= cut).count() if cut is not None else None
    bound = kth_highest(weights, "sample_key", k) if k is not None else None
    return weights.withColumn("kept", F.lit(True) if bound is None else F.col("sample_key") >= bound)
