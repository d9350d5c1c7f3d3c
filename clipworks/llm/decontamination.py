"""Finding and removing benchmark passages in training texts.

Benchmark items are normalised to lower-case words and cut into windows of ten words (a shorter
item is one window).  The windows' hashes are broadcast as a set; each text is scanned once, every
hash hit is verified word by word, and the words inside occurring windows are marked.

A broadcast holds at most ``BLOCK_WORDS`` benchmark words.  A larger benchmark is cut into blocks
by item; the texts then pass one scan per block, which add their marks up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.llm.text import ALPHANUMERIC, LOWER, Span, slices, windows, words
from clipworks.session import cut_lineage

WINDOW = 10
BLOCK_WORDS = 4_000_000
_FILTER_BITS = 20


@dataclass
class Passages:
    """The windows of a block of benchmark items, by window length and sorted by hash."""

    items: list[str | None] = field(default_factory=list)
    item_words: list[list[bytes]] = field(default_factory=list)
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)


def _spelled(span: Span, found, first: int, last: int) -> list[bytes]:
    data = LOWER[span.data[found.starts[first] : found.ends[last - 1]]].tobytes()
    base = found.starts[first]
    return [data[a - base : b - base] for a, b in zip(found.starts[first:last].tolist(), found.ends[first:last].tolist())]


def passages(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Passages:
    """Windows of ``(item id, text)`` pairs; texts without words have none."""
    out = Passages()
    collected: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for span in slices(pa.array([text for _, text in items], pa.large_string())):
        found = words(span, ALPHANUMERIC)
        for k in range(len(span)):
            first, last = int(found.first[k]), int(found.first[k + 1])
            if last == first:
                continue
            size = min(window, last - first)
            hashes = windows(found.hashes[first:last], size)
            number = len(out.items)
            out.items.append(items[span.first + k][0])
            out.item_words.append(_spelled(span, found, first, last))
            collected.setdefault(size, []).append((hashes, np.full(len(hashes), number), np.arange(len(hashes))))
    for size, parts in collected.items():
        hashes, numbers, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        out.by_length[size] = hashes[order], numbers[order], starts[order], present
    return out


def _scan(span: Span, block: Passages) -> tuple[np.ndarray, object, list[set[int]]]:
    """Marks of the words inside verified windows, the words, and the items found in each text."""
    found = words(span, ALPHANUMERIC)
    change = np.zeros(len(found.hashes) + 1, np.int64)
    items: list[set[int]] = [set() for _ in range(len(span))]
    for size, (hashes, numbers, starts, present) in block.by_length.items():
        own = windows(found.hashes, size)
        maybe = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(hashes, own[maybe], side="left")
        hit = low < len(hashes)
        hit[hit] = hashes[low[hit]] == own[maybe[hit]]
        maybe, low = maybe[hit], low[hit]
        high = np.searchsorted(hashes, own[maybe], side="right")
        texts = np.searchsorted(found.first, maybe, side="right") - 1
        whole = maybe + size <= found.first[texts + 1]
        for at, a, b, text in zip(maybe[whole].tolist(), low[whole].tolist(), high[whole].tolist(), texts[whole].tolist()):
            spelled = _spelled(span, found, at, at + size)
            matched = [int(numbers[j]) for j in range(a, b) if block.item_words[numbers[j]][starts[j] : starts[j] + size] == spelled]
            if matched:
                items[text].update(matched)
                change[at] += 1
                change[at + size] -= 1
    return np.cumsum(change[:-1]) > 0, found, items


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in lists of bounded size, read one after the other."""
    part, size = [], 0
    for r in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        cost = len(r[1] or "") // 2 + 1
        if part and size + cost > most:
            yield part
            part, size = [], 0
        part.append((r[0], r[1]))
        size += cost
    yield part


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with one struct column ``passages``: ``n_words, n_hit, items, spans``.

    ``items`` holds the ids of the items with occurring windows, sorted as strings; items with a null
    id mark words but are not listed.  ``spans`` holds the byte ranges ``[start, end)`` of the
    UTF-8 text that marked words cover, neighbours joined.  Null and empty texts have no words; an empty
    benchmark marks nothing.  A column of ``docs`` named ``passages`` is replaced.
    """
    docs = docs.drop("passages")
    schema = T.StructType([*docs.schema.fields, T.StructField("passages", T.StructType.fromDDL("n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>, marks binary"))])
    marked = docs
    for number, items in enumerate(_blocks(benchmark, block_words)):
        block = docs.sparkSession.sparkContext.broadcast(passages(items, window))
        if number:
            marked = cut_lineage(marked)
        marked = marked.mapInArrow(_marker(block), schema)
    return marked.withColumn("passages", F.col("passages").dropFields("marks"))


def _marker(block):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            earlier = batch.column("passages").to_pylist() if "passages" in names else None
            out = []
            for span in slices(batch.column("text")):
                marks, found, items = _scan(span, block.value)
                for k in range(len(span)):
                    first, last = int(found.first[k]), int(found.first[k + 1])
                    own, ids = marks[first:last], {block.value.items[i] for i in items[k]} - {None}
                    if earlier and earlier[span.first + k]["n_hit"]:
                        before = earlier[span.first + k]
                        own = own | np.unpackbits(np.frombuffer(before["marks"], np.uint8), count=last - first).astype(bool)
                        ids |= set(before["items"])
                    spans = []
                    if own.any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                        spans = [{"start": int(found.starts[first + a] - span.offsets[k]), "end": int(found.ends[first + b - 1] - span.offsets[k])} for a, b in zip(edges[::2], edges[1::2])]
                    out.append({"n_words": last - first, "n_hit": int(own.sum()), "items": sorted(ids), "spans": spans, "marks": np.packbits(own).tobytes() if spans else b""})
            column = pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("marks", pa.binary())]))
            kept = [n for n in names if n != "passages"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), column], [*kept, "passages"])

    return mark


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    A removed passage leaves one line feed; ``n_chars``, if there is such a column, is counted anew.
    A document of which no word is left goes; documents without passages, null texts among them, stay as they are.
    """
    marked = mark_passages(docs, benchmark, window).where("passages.n_hit = 0 OR passages.n_hit < passages.n_words")
    raw = F.encode(F.col("text"), "UTF-8")
    spans = F.col("passages.spans")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    hit = F.col("passages.n_hit") > 0
    cleaned = marked.withColumn("text", F.when(hit, F.array_join(pieces, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)
