"""Runs of consecutive positions (gaps and islands) without a window over a whole key.

A stream key such as a microphone can hold a large share of all rows, so a window
partitioned by the key alone would put that share into one task.  Here a run's first
position is found by an anti-join with the shifted rows, and every row learns the start of
its run by a running maximum inside fixed blocks of positions (bounded window partitions)
plus a carry from earlier blocks, computed on the per-block table, which is smaller than the
rows by the block length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def run_starts(rows: DataFrame, keys: list[str], pos: str, block: int = BLOCK) -> DataFrame:
    """``rows`` with ``run_start``: the first position of the run of consecutive positions holding each row.

    ``rows`` must hold each ``(keys, pos)`` once; positions are integers.  It is read three
    times, so pass a stored or materialised table when it is expensive to compute.
    """
    shifted = rows.select(*keys, (F.col(pos) + 1).alias(pos))
    firsts = rows.join(shifted, [*keys, pos], "left_anti").select(*keys, pos, F.lit(True).alias("_first"))
    marked = (
        rows.join(firsts, [*keys, pos], "left")
        .withColumn("_block", F.floor(F.col(pos) / block))
        .withColumn("_start_here", F.when(F.col("_first"), F.col(pos)))
    )
    in_block = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local", F.max("_start_here").over(in_block))
    per_block = marked.groupBy(*keys, "_block").agg(F.max("_start_here").alias("_block_start"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_block", F.max("_block_start").over(earlier).alias("_carry"))
    out = marked.join(carry, [*keys, "_block"], "left")
    return out.withColumn("run_start", F.coalesce("_local", "_carry")).drop("_first", "_block", "_start_here", "_local", "_carry")
