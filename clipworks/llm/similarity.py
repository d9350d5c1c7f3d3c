"""Near-duplicate texts: links between word-shingle sets with a Jaccard similarity of 0.8 or more.

Equal sets are merged first.  Every set is then filed under ``BANDS`` keys, each made of its smallest members under ``ROWS`` different
orders, and sets filed together form families.  Two sets of similarity s share one such key with the chance s ** ROWS, so a similar pair
is missed with a chance under 1e-11, while of the pairs with a similarity of 0.1 one in 200 meets and unrelated texts do not.

Within a family, a signature tree finds the links: nodes hold the OR of their sets' bitmaps, the sizes' range and the components, and a dual
traversal drops node pairs whose greatest possible overlap is too small or that are linked already.  Remaining pairs are compared
exactly.  Only links that join components are returned, so thousands of near copies cost about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.components import connected
from clipworks.llm.storage import stored
from clipworks.llm.text import SPACED, Span, mix, slices, windows, words

SHINGLE_WORDS = 5
BANDS, ROWS = 50, 4
#: Most sets that one task compares with each other; a larger family is compared block by block.
BLOCK_SETS = 4096
_LEAF = 64
#: Multiplying by one of these (odd) numbers puts hashes in a new order.
_ORDERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(span: Span, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one of fewer words is a single shingle, without words none."""
    found = words(span, SPACED)
    whole = windows(found.hashes, size)
    for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if last - first >= size:
            yield np.unique(whole[first : last - size + 1])
        elif last > first:
            yield mix(windows(found.hashes[first:last], last - first) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def family_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys for each of ``sets``, none of them empty."""
    members = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for number, order in enumerate(_ORDERS):
        band = number // ROWS
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(members * order, starts))
    return keys


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class SignatureTree:
    """Bitmaps of many sets, combined level by level."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda k: (len(sets[k]), int(sets[k][0]))))
        self.sets = [sets[k] for k in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        bits = max(64, min(1 << 16, 1 << int(np.ceil(np.log2(np.median(self.sizes) + 1)))))
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        for k, s in enumerate(self.sets):
            at = s & np.uint64(bits - 1)
            np.bitwise_or.at(self.maps[k], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        self.merged = self.sizes - np.bitwise_count(self.maps).sum(axis=1)  # shingles that share a bit with another
        starts = np.arange(0, len(sets), _LEAF)
        self.levels = [(np.bitwise_or.reduceat(self.maps, starts), np.minimum.reduceat(self.sizes, starts), np.maximum.reduceat(self.sizes, starts), np.maximum.reduceat(self.merged, starts))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, merged = self.levels[-1]
            starts = np.arange(0, len(maps), 4)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(merged, starts)))

    def links(self, percent: int, block: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Pairs of similar sets that join all components; with ``block``, links across blocks are sought first."""
        parent = np.arange(len(self.sets))
        found: list[tuple[int, int]] = []

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = parent[parent[k]]
                k = parent[k]
            return k

        def leaves(i: int, j: int) -> None:
            a, b = np.arange(i * _LEAF, min((i + 1) * _LEAF, len(parent))), np.arange(j * _LEAF, min((j + 1) * _LEAF, len(parent)))
            tops_a, tops_b = np.array([root(k) for k in a]), np.array([root(k) for k in b])
            apart = tops_a[:, None] != tops_b
            if i == j:
                apart &= a[:, None] < b
            if not apart.any():
                return
            most = np.bitwise_count(self.maps[a][:, None] & self.maps[b]).sum(axis=2) + np.minimum(self.merged[a][:, None], self.merged[b])
            most = np.minimum(most, np.minimum(self.sizes[a][:, None], self.sizes[b]))
            near = apart & (most * (100 + percent) >= percent * (self.sizes[a][:, None] + self.sizes[b]))
            for x, y in zip(*np.nonzero(near)):
                p, q = root(int(a[x])), root(int(b[y]))
                if p != q and _similar(self.sets[a[x]], self.sets[b[y]], percent):
                    parent[max(p, q)] = min(p, q)
                    found.append((int(self.order[a[x]]), int(self.order[b[y]])))

        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, i, j = waiting.pop()
            maps, low, high, merged = self.levels[level]
            most = min(int(np.bitwise_count(maps[i] & maps[j]).sum()) + int(min(merged[i], merged[j])), int(high[i]), int(high[j]))
            if most * (100 + percent) < percent * int(low[i] + low[j]) or 100 * high[i] < percent * low[j] or 100 * high[j] < percent * low[i]:
                continue
            if level == 0:
                leaves(i, j)
                continue
            below = len(self.levels[level - 1][0])
            for x in range(4 * i, min(4 * i + 4, below)):
                waiting.extend((level - 1, x, y) for y in range(max(4 * j, x) if i == j else 4 * j, min(4 * j + 4, below)))
        return found


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id`` of each text and the keys under which its set is filed."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slices(batch.column("text")):
                sets = list(shingle_sets(span, size))
                counts = np.array([len(own) for own in sets], np.int64)
                ids = [int(mix(own + np.uint64(len(own))).sum().view(np.int64)) if len(own) else None for own in sets]
                # A single shingle is similar to nothing but itself.
                several = counts > 1
                keys = family_keys([own for own in sets if len(own) > 1]).view(np.int64).ravel() if several.any() else np.zeros(0, np.int64)
                ends = np.concatenate([[0], np.cumsum(several * BANDS)]).astype(np.int32)
                part = batch.slice(span.first, len(span))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(counts), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, keys)], ["doc_id", "text_key", "n_shingles", "set_id", "keys"])

    return docs.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>")


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within the families of ``members`` (``family, block, other, set_id, text``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def linked() -> pa.RecordBatch:
            pairs = SignatureTree(sets).links(percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in pairs], pa.int64()), pa.array([ids[b] for _, b in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            groups = list(zip(batch.column("family").to_pylist(), batch.column("task").to_pylist()))
            own = batch.column("set_id").to_pylist()
            at = 0
            for span in slices(batch.column("text")):
                for found in shingle_sets(span, size):
                    if groups[at] != group:
                        if len(ids) > 1:
                            yield linked()
                        group, ids, sets = groups[at], [], []
                    ids.append(own[at])
                    sets.append(found)
                    at += 1
        if len(ids) > 1:
            yield linked()

    return members.repartition("family", "task").sortWithinPartitions("family", "task", "set_id").select("family", "task", "set_id", "text").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = 80, block: int = BLOCK_SETS) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.  Texts without words (null, empty, blank) have no shingles
    and are linked with nothing.  Rows without an id take part, but never name a component unless nothing else does (null).
    ``text_key`` is a hash of the text; with ``doc_id`` it tells apart rows that repeat an id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    described = stored(_described(texts, size), "shingle-sets")
    # One row stands for all that have the same set.
    merged = described.where("n_shingles > 1").groupBy("set_id").agg(F.min(F.xxhash64("doc_id", "text_key")).alias("row_key"))
    filed = described.where("n_shingles > 1").select("set_id", F.explode("keys").alias("key"))
    first = filed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a < z").select("key", "a")
    together = filed.join(first, "key").select("a", F.col("set_id").alias("b")).distinct()
    families = stored(connected(together), "families").select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.count("*").alias("sets"))
    blocks = F.ceil(F.col("sets") / block).cast("int")
    chosen = families.join(sizes, "family").join(merged, "set_id").select("set_id", "family", "row_key", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("block"))
    own = texts.select(F.xxhash64("doc_id", "text_key").alias("row_key"), "text").join(chosen, "row_key")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, F.col("block")) * F.col("blocks") + F.greatest(o, F.col("block")))
    members = own.withColumn("task", F.explode(others))
    links = stored(_links(members, size, percent), "similar-sets")
    joined = connected(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    grouped = described.select("doc_id", "text_key", "n_shingles", "set_id").join(joined, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    names = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(names, "group", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``.

    Texts without words are kept, as are rows without an id; rows that repeat a kept id and its text stay once.
    """
    text_key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = near_duplicates(docs, size, percent).where("doc_id = component_id").select("doc_id", F.col("text_key").alias("__text_key")).distinct()
    keyed = docs.withColumn("__text_key", text_key)
    kept = keyed.where("doc_id IS NOT NULL").join(found, ["doc_id", "__text_key"], "left_semi").dropDuplicates(["doc_id", "__text_key"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
