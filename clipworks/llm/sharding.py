"""Reproducible shuffling of a table into shards by a Feistel permutation of its row numbers.

Every row gets a global row number (its rank by id, then content), a keyed Feistel network
permutes the numbers, and values that fall outside the table are permuted again until they
fall inside (cycle walking).  Position ``p`` of the permutation is slot ``p // shards`` of shard
``p % shards``: shard sizes differ by one row at most, every slot can be computed from the row
number alone, and :func:`row_at` leads back from a slot to its row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.text import mix
from clipworks.session import cut_lineage

ROUNDS = 6
_POSITION_BITS = 33  # of monotonically_increasing_id: the row's place within its partition


def _half_bits(rows: int) -> int:
    return max(1, (max(rows - 1, 1).bit_length() + 1) // 2)


def _network(values: np.ndarray, rows: int, seed: int, rounds: range) -> np.ndarray:
    """One pass through the network, forwards or (with falling ``rounds``) backwards."""
    bits = np.uint64(_half_bits(rows))
    low = (np.uint64(1) << bits) - np.uint64(1)
    left, right = values >> bits, values & low
    forwards = rounds.step > 0
    for r in rounds:
        key = np.uint64((seed * ROUNDS + r) * 0x9E3779B97F4A7C15 % (1 << 64))
        if forwards:
            left, right = right, left ^ (mix(right + key) & low)
        else:
            left, right = right ^ (mix(left + key) & low), left
    return (left << bits) | right


def _walk(values: np.ndarray, rows: int, seed: int, rounds: range) -> np.ndarray:
    out = _network(values.astype(np.uint64), rows, seed, rounds)
    while len(outside := np.flatnonzero(out >= np.uint64(rows))):
        out[outside] = _network(out[outside], rows, seed, rounds)
    return out.astype(np.int64)


def permute(row_numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Positions of row numbers 0 .. rows-1 in the shuffled order."""
    return _walk(row_numbers, rows, seed, range(ROUNDS))


def row_at(shard: np.ndarray, slot: np.ndarray, rows: int, shards: int, seed: int = 0) -> np.ndarray:
    """Row numbers that :func:`permute` sent to the given slots."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), rows, seed, range(ROUNDS - 1, -1, -1))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``doc_id, row_number, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.  Rows are numbered by
    (doc_id, text checksum, size), null ids first; only fully equal rows may swap numbers between runs.
    An empty table gives an empty result.  Other columns are ignored.  The texts themselves are
    never shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    order = ["doc_id", "text_crc32", "size", "tie"]
    ranked = keys.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranked.drop("tie")).withColumn("place", F.monotonically_increasing_id())
    # One number per partition reaches the driver.
    found = placed.groupBy(F.shiftright("place", _POSITION_BITS).alias("part")).count().collect()
    offsets = np.zeros(max((r["part"] for r in found), default=0) + 2, np.int64)
    for r in found:
        offsets[r["part"] + 1] = r["count"]
    offsets = np.cumsum(offsets)
    rows = int(offsets[-1])

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            number = offsets[place >> _POSITION_BITS] + (place & ((1 << _POSITION_BITS) - 1))
            position = permute(number, rows, seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(number), batch.column("size"), batch.column("text_crc32"), pa.array((position % shards).astype(np.int32)), pa.array(position // shards)],
                ["doc_id", "row_number", "size", "text_crc32", "shard", "slot"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(slots, f"doc_id {kind}, row_number long, size long, text_crc32 long, shard int, slot long")
