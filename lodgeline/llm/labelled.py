"""Bounded samples of labelled documents, small enough to send to every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Sample = tuple[np.ndarray, np.ndarray]  # document ids in order, and their labels


def labelled_sample(labels: DataFrame, column: str, most: int) -> Sample:
    """`most` labelled documents at most, those with the smallest hashes; nulls are left out."""
    rows = (labels.select(F.col("doc_id").cast("long"), F.col(column).cast("long").alias("label")).dropna()
                  .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return rows["doc_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)


def look_up(sample: Sample, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which ids are in the sample, and the label of each (0 where there is none)."""
    known, label = sample
    if not len(known):
        return np.zeros(len(ids), bool), np.zeros(len(ids), np.int64)
    wanted = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = (known[at] == wanted) & ids.is_valid().to_numpy(zero_copy_only=False)
    return found, np.where(found, label[at], 0)
