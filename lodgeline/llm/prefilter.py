"""A bitmap that keeps rows out of a shuffle when their id isn't wanted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import send_package

BITS = 1 << 27  # 16 MB, whatever the number of ids
BLOCK = 1 << 15  # bits of one of Spark's bitmaps


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in wanted, and a few others that share a bit with one.

    The more ids are wanted, the more others pass; a join has to follow.
    """
    def bit(df: DataFrame):
        return F.pmod(F.xxhash64(df["doc_id"]), F.lit(BITS))

    found = wanted.select(bit(wanted).alias("bit")).groupBy(F.floor(F.col("bit") / BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit") % BLOCK).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in found.toLocalIterator():
        at = row["block"] * BLOCK // 8
        bits[at:at + BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def is_set(position: pd.Series) -> pd.Series:
        at = position.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.filter(is_set(bit(docs)))
