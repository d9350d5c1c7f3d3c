"""Exact nearest vectors by inner product from a vector-approximation file.

Vectors are stored twice: as coarse cells (six bits a component, with a cell width for each vector) and exactly.  A query
first scans the cells, which bound every score from both sides, and learns how good its k-th result is at least.  It then reads exact
vectors in the order of their upper bounds until no remaining bound can reach the results it has.

The file is dealt into groups of bounded size.  A task holds one group and lets all queries pass by; the best of a query's results from every group are
its answer.  Neither vectors nor queries pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipworks.llm.storage import stored

GROUP_BYTES = 8 << 20  # of exact vectors in one group
BLOCK_QUERIES = 512
BLOCK_VECTORS = 4096
CELLS = 32  # on each side of zero
SCALE = 256
_EXACT = float(2**53)
_MOST = 2**63 - 1


def approximation_file(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Write ``row, vec_id, size, width, cells, exact`` for every usable vector and read it back.

    Components become ``floor(scale * x)``.  Vectors that are null or hold null or non-finite components, and
    rows without an id, take no part.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
            ends = np.cumsum(sizes)
            out: dict[str, list] = {k: [] for k in ("row", "vec_id", "size", "width", "cells", "exact")}
            rows, ids = batch.column("row").to_pylist(), batch.column("vec_id").to_pylist()
            for k in range(len(batch)):
                own = values[ends[k] - sizes[k] : ends[k]]
                if not np.isfinite(own).all():
                    continue
                whole = np.floor(own * scale)
                width = 2.0 ** max(0, int(np.ceil(np.log2((np.abs(whole).max(initial=0) + 1) / CELLS))))
                out["row"].append(rows[k])
                out["vec_id"].append(ids[k])
                out["size"].append(len(own))
                out["width"].append(width)
                out["cells"].append(np.floor(whole / width).astype(np.int8).tobytes())
                out["exact"].append(whole.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out["row"], pa.int64()), pa.array(out["vec_id"], pa.int64()), pa.array(out["size"], pa.int32()), pa.array(out["width"], pa.float64()), pa.array(out["cells"], pa.binary()), pa.array(out["exact"], pa.binary())], list(out))

    usable = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    return stored(usable.mapInArrow(cells, "row long, vec_id long, size int, width double, cells binary, exact binary"), "vector-cells")


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), size).astype(np.float64)


class _Queries:
    """Some queries of equal length."""

    def __init__(self, rows: pa.RecordBatch, size: int):
        self.rows, self.ids = rows.column("row").to_numpy(), rows.column("vec_id").to_numpy()
        self.size = size
        self.exact = _matrix(rows.column("exact"), size, np.float64)
        self.above, self.below = np.maximum(self.exact, 0).sum(axis=1), np.minimum(self.exact, 0).sum(axis=1)

    def bounds(self, cells: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each vector (rows) for each query (columns)."""
        near = (cells @ self.exact.T) * width[:, None]
        slack = np.abs(near) * 1e-12 + (np.abs(self.exact).max(initial=0) * width.max(initial=1) * CELLS * max(self.size, 1)) * 1e-14
        return near + (width[:, None] - 1) * self.below - slack, near + (width[:, None] - 1) * self.above + slack

    def scores(self, query: int, exact: np.ndarray) -> list[int]:
        own = self.exact[query]
        if np.abs(own).max(initial=0) * np.abs(exact).max(initial=0) * max(self.size, 1) < _EXACT:
            return (exact @ own).astype(np.int64).tolist()
        whole = [int(x) for x in own]
        return [max(-_MOST, min(_MOST, sum(a * int(b) for a, b in zip(whole, row)))) for row in exact]


class _Vectors:
    """The vectors of equal length in one group."""

    def __init__(self, parts: list[pa.RecordBatch], size: int):
        self.ids = np.concatenate([p.column("vec_id").to_numpy() for p in parts])
        self.width = np.concatenate([p.column("width").to_numpy() for p in parts])
        self.cells = np.frombuffer(b"".join(c for p in parts for c in p.column("cells").to_pylist()), np.int8).reshape(len(self.ids), size)
        self.exact = np.frombuffer(b"".join(c for p in parts for c in p.column("exact").to_pylist()), np.float64).reshape(len(self.ids), size)

    def _bounds(self, q: _Queries) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, len(self.ids), BLOCK_VECTORS):
            part = slice(at, at + BLOCK_VECTORS)
            yield at, self.ids[part, None] != q.ids, *q.bounds(self.cells[part].astype(np.float64), self.width[part])

    def best(self, q: _Queries, k: int) -> list[tuple[int, int, int, int]]:
        """``query row, query id, vector id, score`` of the ``k`` best vectors for each query."""
        least = np.full((k, len(q.ids)), -np.inf)
        for _, other, low, _ in self._bounds(q):
            least = np.sort(np.concatenate([least, np.where(other, low, -np.inf)]), axis=0)[-k:]
        results: list[list[tuple[int, int]]] = [[] for _ in q.ids]
        for first, other, _, high in self._bounds(q):
            reach = other & (high >= least[0])
            for number in np.flatnonzero(reach.any(axis=0)):
                rows = np.flatnonzero(reach[:, number])
                rows = rows[np.argsort(-high[rows, number], kind="stable")]
                own = results[number]
                for at in range(0, len(rows), 4 * k):
                    near = rows[at : at + 4 * k]
                    if len(own) == k and high[near[0], number] < -own[-1][0]:
                        break
                    own.extend(zip([-s for s in q.scores(number, self.exact[first + near])], self.ids[first + near].tolist()))
                    own.sort()
                    del own[k:]
        return [(row, query, vector, -score) for row, query, own in zip(q.rows.tolist(), q.ids.tolist(), results) for score, vector in own]


def nearest(file: DataFrame, queries: Column, k: int = 5, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query row of an approximation file.

    ``queries`` selects the query rows.  A query never meets vectors under its own id; equal scores go to the smaller id, and a query with
    fewer than ``k`` others gets them all.  Vectors of different lengths are not compared.  Scores beyond 64 bits are
    held at the limit.  Repeated query rows are answered one by one.
    """
    values = file.agg(F.sum("size")).first()[0] or 0
    groups = values * 8 // group_bytes + 1
    columns = ["row", "vec_id", "size", "width", "cells", "exact"]
    vectors = file.select(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"), F.lit(False).alias("asked"), *columns)
    asked = file.where(queries).withColumn("cells", F.lit(b"")).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), F.lit(True).alias("asked"), *columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, held = None, {}, {}
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("group", "asked", "size")])
            for a, b in pairwise([0, *(np.flatnonzero((np.diff(kinds) != 0).any(axis=0)) + 1).tolist(), len(batch)]):
                if a == b:
                    continue
                number, is_query, size = kinds[:, a].tolist()
                if number != group:
                    group, waiting, held = number, {}, {}
                if not is_query:
                    waiting.setdefault(size, []).append(batch.slice(a, b - a))
                    continue
                if size in waiting:
                    held[size] = _Vectors(waiting.pop(size), size)
                for at in range(a, b if size in held else a, BLOCK_QUERIES):
                    found = held[size].best(_Queries(batch.slice(at, min(BLOCK_QUERIES, b - at)), size), k)
                    results = zip(*found) if found else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in results], ["query_row", "query_id", "vec_id", "score"])

    # Vectors come before the queries of their group.
    dealt = vectors.unionByName(asked).repartition(groups, "group").sortWithinPartitions("group", "asked", "size")
    found = dealt.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
