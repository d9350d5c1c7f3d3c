"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns); a component is named by its smallest node.

    Each round links the neighbours of a node to the smallest of them, first the larger neighbours, then the smaller
    ones, until nothing moves; rounds grow with the logarithm of the longest path.  Edges of a node to itself keep it in the
    result.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v >= u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(least.select("u", F.col("m").alias("v"))).where("u >= v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        pairs = stored(small.distinct(), "components")
        now = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
        if now == state:
            return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        state = now
