"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids, each linked id as node with component, the smallest id reachable.

    Every id hands its smallest neighbour to the others, larger and smaller neighbours in turn,
    until each component is a star around its smallest id. Rounds grow with the logarithm of a
    component's length; each round is written, so that a lost executor costs one round at most.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct()
    mark = None
    while True:
        both = pairs.union(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        larger = both.filter("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).union(
            lowest.select("node", F.col("low").alias("to")))
        pairs = stored(smaller.filter("node > to").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = pairs.select("node", F.col("to").alias("component"))
    return stars.union(pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
