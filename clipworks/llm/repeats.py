"""Removing passages that repeat across documents, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id.  Equal strings share their
smallest inner hash (the minimizer), so comparing only strings with the same minimizer finds every repeat:

1. minimizers are dealt out by hash; those found in several documents set bits in a filter of fixed size,
2. the pieces of text around minimizers that pass the filter are dealt out the same way, and each of their strings
   learns the smallest document it starts in,
3. the covered ranges return to their documents.

The filter (``FILTER_BITS``) only saves traffic: bits set by chance cost time, never results.  The number of buckets grows with the bytes of
the table.  A minimizer found all over the table would still fill one bucket, so its strings are dealt out by their own hash, and of equal
strings in a slice of texts only those of the smallest document are sent: the others are covered already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.llm.text import Span, mix, prefix_hash, range_hash, slices
from clipworks.session import cut_lineage

LENGTH = 50
INNER = 20
FILTER_BITS = 28
BUCKET_BYTES = 2 << 20
#: Buckets that one task works through; it is handed all their rows at once.
TASK_BUCKETS = 8
SLICE_BYTES = 1 << 20
#: Pieces of so many bytes, and strings of an eighth as many, are dealt out together: rows with much for a bucket compress well and are few.
DEALT_BYTES = 16 << 20
#: So many minimizers are dealt out together.
DEALT_KEYS = 1 << 20
#: A minimizer with so many pieces (about a hundred bytes each) is frequent.
FREQUENT = 1 << 14
#: Parts in which the driver reads the filter.
READS = 8
#: What a row dealt to a bucket holds.
PIECES, STRINGS, SPANS = range(3)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def pieces(span: Span, length: int, inner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one minimizer: its hash, the first string's start, the number of strings, the text."""
    size = len(span.data)
    none = np.zeros(0, np.int64)
    if size < length:
        return none.astype(np.uint64), none, none, none
    at = np.arange(size - inner + 1)
    least = _least(mix(range_hash(prefix_hash(span.data), at, at + inner)), length - inner + 1)
    long = np.flatnonzero(np.diff(span.offsets) > length)  # the line feed counts
    change = np.zeros(len(least) + 1, np.int64)
    change[span.offsets[long]] += 1
    change[span.offsets[long + 1] - length] -= 1
    valid = np.cumsum(change[:-1]) > 0
    same = np.concatenate([[False], valid[:-1] & (least[1:] == least[:-1])])
    starts = np.flatnonzero(valid & ~same)
    ends = np.flatnonzero(valid & ~np.concatenate([(valid & same)[1:], [False]]))
    # The smallest of many hashes are small numbers: mixed once more, they fill buckets and filter evenly.
    return mix(least[starts]), starts, ends - starts + 1, np.searchsorted(span.offsets, starts, side="right") - 1


def _joined(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _dealt(keys: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), part


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each bucket, from batches sorted by bucket; binary values stay in the batch's memory."""
    bucket, rows = None, []
    for batch in batches:
        columns = [c.to_pylist() if pa.types.is_integer(c.type) else [v.as_buffer() for v in c] for c in batch.columns]
        for values in zip(*columns):
            row = dict(zip(batch.schema.names, values))
            if row["bucket"] != bucket and rows:
                yield bucket, rows
                rows = []
            bucket = row["bucket"]
            rows.append(row)
    if rows:
        yield bucket, rows


def _by_bucket(dealt: DataFrame, bits: int) -> DataFrame:
    return dealt.repartition(max(1, (1 << bits) // TASK_BUCKETS), "bucket").sortWithinPartitions("bucket")


def _piece_hashes(row: dict, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a row of pieces: prefix sums over its data, where each piece begins, and a hash of each whole piece."""
    sizes = np.frombuffer(row["strings"], np.int32).astype(np.int64) + length - 1
    sums = prefix_hash(np.frombuffer(pa.decompress(row["data"], row["size"], "zstd"), np.uint8))
    begin = np.cumsum(sizes) - sizes
    return sums, begin, mix(range_hash(sums, begin, begin + sizes) + sizes.astype(np.uint64))


def _times(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each key occurs, told where it stands with its smallest and its largest id; 0 elsewhere."""
    times = np.zeros(len(keys), np.int64)
    if len(keys):
        order = np.lexsort((ids, keys))
        at = _runs(keys[order])
        times[order[at[1:] - 1]] = 1
        times[order[at[:-1]]] += np.diff(at) - 1
    return times


def _filter(texts: DataFrame, length: int, inner: int, bits: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the minimizers that several documents hold, and the sorted places of the frequent ones among these bits."""
    own_bits = FILTER_BITS - bits

    def rows(waiting: list[tuple]) -> pa.RecordBatch:
        """What several slices left waiting, dealt out."""
        keys, ids, times = map(np.concatenate, zip(*waiting))
        waiting.clear()
        out = []
        for bucket, part in _dealt(keys, bits):
            at = _runs(ids[part])
            tails = (keys[part] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            out.append((bucket, ids[part[at[:-1]]].tobytes(), np.diff(at).astype(np.int32).tobytes(), tails.tobytes(), times[part].tobytes()))
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "ids", "counts", "keys", "times"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for span in slices(batch.column("text"), SLICE_BYTES):
                keys, _, _, text = pieces(span, length, inner)
                times = _times(keys, ids[span.first + text])
                once = times > 0
                waiting.append((keys[once], ids[span.first + text[once]], np.minimum(times[once], 0xFFFF).astype(np.uint16)))
                if sum(len(w[0]) for w in waiting) >= DEALT_KEYS:
                    yield rows(waiting)
        if waiting:
            yield rows(waiting)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _groups(batches):
            keys = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
            ids = np.concatenate([np.repeat(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["counts"], np.int32)) for r in rows])
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            at = _runs(keys)[:-1]
            times = np.add.reduceat(np.concatenate([np.frombuffer(r["times"], np.uint16) for r in rows])[order], at, dtype=np.int64)
            several = np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at)
            present = np.zeros(1 << own_bits, bool)
            present[keys[at[several]] >> np.uint32(32 - own_bits)] = True
            often = np.unique(keys[at[several & (times >= frequent)]] >> np.uint32(32 - own_bits))
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(present).tobytes()]), pa.array([often.tobytes()])], ["bucket", "present", "often"])

    dealt = texts.mapInArrow(hashes, "bucket int, ids binary, counts binary, keys binary, times binary")
    found = _by_bucket(dealt, bits).mapInArrow(shared, "bucket int, present binary, often binary")
    whole = np.zeros((1 << bits, (1 << own_bits) // 8), np.uint8)
    often = [np.array([1 << FILTER_BITS])]  # beyond all places, so that a search always ends at one
    # All buckets are worked through side by side before the driver reads the first of them.
    for r in cut_lineage(found).coalesce(READS).toLocalIterator():
        whole[r["bucket"]] = np.frombuffer(r["present"], np.uint8)
        often.append(np.frombuffer(r["often"], np.uint32).astype(np.int64) + (r["bucket"] << own_bits))
    return whole.ravel(), np.sort(np.concatenate(often))


def _merged(row: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each row in order, those that touch as one."""
    order = np.lexsort((low, row))
    row, low, high = row[order], low[order], high[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (low[1:] > high[:-1])]))
    return row[new], low[new], np.maximum.reduceat(high, new)


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which strings also start in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    at = _runs(hashes[order])
    later = np.empty(len(order), bool)
    later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], at[:-1]), np.diff(at))
    return later


def _dealt_strings(who: np.ndarray, local: np.ndarray, hashes: np.ndarray, length: int, bits: int) -> Iterator[tuple]:
    """Rows for strings of frequent minimizers: ranges that others of them cover, and the remaining strings by their hash."""
    later = _later(hashes, who[:, 0])
    if later.any():
        row, low, high = _merged(who[later, 1], local[later], local[later] + length)
        yield int(row[0]) & ((1 << bits) - 1), SPANS, row.tobytes(), b"", low.astype(np.int32).tobytes(), high.astype(np.int32).tobytes(), 0, b""
    who, local, hashes = who[~later], local[~later], hashes[~later]
    for bucket, part in _dealt(hashes, bits):
        runs = _runs(who[part, 1])
        yield bucket, STRINGS, who[part][runs[:-1]].tobytes(), np.diff(runs).astype(np.int32).tobytes(), local[part].astype(np.int32).tobytes(), b"", 0, hashes[part].tobytes()


def _dealt_pieces(keys: np.ndarray, who: np.ndarray, starts: np.ndarray, strings: np.ndarray, data: np.ndarray, length: int, bits: int) -> Iterator[tuple]:
    """Rows for the other pieces, by their minimizer."""
    sizes = strings + length - 1
    begin = np.cumsum(sizes) - sizes
    for bucket, part in _dealt(keys, bits):
        runs = _runs(who[part, 1])
        content = data[_joined(begin[part], sizes[part])].tobytes()
        yield bucket, PIECES, who[part][runs[:-1]].tobytes(), np.diff(runs).astype(np.int32).tobytes(), starts[part].astype(np.int32).tobytes(), strings[part].astype(np.int32).tobytes(), len(content), pa.compress(content, "zstd", asbytes=True)


def _covered_strings(rows: list[dict], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the strings that smaller documents hold, from rows of strings."""
    ids, numbers = np.concatenate([np.repeat(np.frombuffer(r["texts"], np.int64).reshape(-1, 2), np.frombuffer(r["counts"], np.int32), axis=0) for r in rows]).T
    start = np.concatenate([np.frombuffer(r["starts"], np.int32) for r in rows]).astype(np.int64)
    later = _later(np.concatenate([np.frombuffer(r["data"], np.uint64) for r in rows]), ids)
    return numbers[later], start[later], start[later] + length


def _covered_pieces(rows: list[dict], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the strings that smaller documents hold, from rows of pieces."""
    pairs = [np.frombuffer(r["texts"], np.int64).reshape(-1, 2) for r in rows]
    before = np.cumsum([0, *map(len, pairs)])
    ids, numbers = np.concatenate(pairs).T
    text = np.concatenate([np.repeat(np.arange(k, k + len(p), dtype=np.int32), np.frombuffer(r["counts"], np.int32)) for k, p, r in zip(before, pairs, rows)])
    start = np.concatenate([np.frombuffer(r["starts"], np.int32) for r in rows]).astype(np.int64)
    strings = np.concatenate([np.frombuffer(r["strings"], np.int32) for r in rows]).astype(np.int64)
    whole = np.concatenate([_piece_hashes(r, length)[2] for r in rows])
    # Of equal pieces only those in the smallest document need a closer look; in all others every byte goes.
    order = np.argsort(whole, kind="stable")
    at = _runs(whole[order])
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[text[order]], at[:-1]), np.diff(at))
    later = ids[text] > least
    look, done = np.flatnonzero(~later), 0
    parts = []
    for r in rows:
        sums, begin, hashes = _piece_hashes(r, length)
        own = np.flatnonzero(~later[done : done + len(hashes)])
        done += len(hashes)
        places = _joined(begin[own], np.frombuffer(r["strings"], np.int32)[own].astype(np.int64))
        parts.append(mix(range_hash(sums, places, places + length)))
    hashes = np.concatenate(parts)
    parts.clear()
    ends = np.cumsum(strings[look])
    rows_hit, places = [numbers[text[later]]], [start[later]]
    for share in range(16):  # a sixteenth of the strings at a time, to bound memory
        at = np.flatnonzero(hashes >> np.uint64(60) == share)
        if not len(at):
            continue
        at = at[np.argsort(hashes[at], kind="stable")]
        runs = _runs(hashes[at])
        piece = np.searchsorted(ends, at, side="right")
        own = ids[text[look[piece]]]
        hit = own > np.repeat(np.minimum.reduceat(own, runs[:-1]), np.diff(runs))
        piece, at = look[piece[hit]], at[hit] - (ends - strings[look])[piece[hit]]
        rows_hit.append(numbers[text[piece]])
        places.append(start[piece] + at)
    row, low = np.concatenate(rows_hit), np.concatenate(places)
    high = low + length
    high[: int(later.sum())] += strings[later] - 1
    return row, low, high


def _deal(texts: DataFrame, present: np.ndarray, often: np.ndarray, length: int, inner: int, bits: int) -> DataFrame:
    """The pieces and strings to compare, each row for one bucket."""
    shared = texts.sparkSession.sparkContext.broadcast((present, often))
    names = ["bucket", "kind", "texts", "counts", "starts", "strings", "size", "data"]

    def rows(deal: Callable[..., Iterator[tuple]], waiting: list[tuple]) -> pa.RecordBatch:
        """What several slices left waiting, dealt out."""
        arrays = map(np.concatenate, zip(*waiting))
        waiting.clear()
        columns = zip(*deal(*arrays, length, bits))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = shared.value
        usual: list[tuple] = []
        hot: list[tuple] = []
        for batch in batches:
            who = np.stack([batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()], axis=1)
            for span in slices(batch.column("text"), SLICE_BYTES):
                keys, starts, strings, text = pieces(span, length, inner)
                at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passed = np.flatnonzero(known[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1)
                frequent = often[np.searchsorted(often, at[passed])] == at[passed]
                one, many = passed[~frequent], passed[frequent]
                if len(one):
                    data = span.data[_joined(starts[one], strings[one] + length - 1)]
                    usual.append((keys[one], who[span.first + text[one]], starts[one] - span.offsets[text[one]], strings[one], data))
                if len(many):
                    places, own = _joined(starts[many], strings[many]), np.repeat(text[many], strings[many])
                    hot.append((who[span.first + own], places - span.offsets[own], mix(range_hash(prefix_hash(span.data), places, places + length))))
                if sum(len(w[-1]) for w in usual) >= DEALT_BYTES:
                    yield rows(_dealt_pieces, usual)
                if sum(len(w[-1]) for w in hot) >= DEALT_BYTES // 8:
                    yield rows(_dealt_strings, hot)
        if usual:
            yield rows(_dealt_pieces, usual)
        if hot:
            yield rows(_dealt_strings, hot)

    return texts.mapInArrow(contexts, "bucket int, kind int, texts binary, counts binary, starts binary, strings binary, size long, data binary")


def _covered(dealt: DataFrame, length: int, bits: int) -> DataFrame:
    """``row, spans``: ranges of each text that strings of smaller documents cover (pairs of 32-bit integers)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches):
            found = [(np.frombuffer(r["texts"], np.int64), np.frombuffer(r["starts"], np.int32), np.frombuffer(r["strings"], np.int32)) for r in rows if r["kind"] == SPANS]
            for kind, covered in ((STRINGS, _covered_strings), (PIECES, _covered_pieces)):
                if own := [r for r in rows if r["kind"] == kind]:
                    found.append(covered(own, length))
            row, low, high = map(np.concatenate, zip(*found))
            if not len(row):
                continue
            row, low, high = _merged(row, low, high)
            spans = np.stack([low, high], axis=1).astype(np.int32)
            texts = _runs(row)
            yield pa.RecordBatch.from_arrays([pa.array(row[texts[:-1]]), pa.array([spans[a:b].tobytes() for a, b in zip(texts[:-1], texts[1:])], pa.binary())], ["row", "spans"])

    return _by_bucket(dealt, bits).mapInArrow(compare, "row long, spans binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, inner: int = INNER, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs``.

    ``spans`` are the removed byte ranges ``[start, end)`` of the UTF-8 text, ``kept`` the remaining bytes.  Strings never cross
    texts; null texts are empty.  Rows that share an id do not remove each other's bytes, and a row without an id is compared as if its
    id were the largest.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows are named by their content: the table is read several times, in whatever order.
    texts = docs.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id").cast("long").alias("given"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), text.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(FILTER_BITS - 3, max(2, int(total // BUCKET_BYTES).bit_length()))
    used = texts.select("row", "doc_id", "text")
    dealt = _deal(used, *_filter(used, length, inner, bits, frequent), length, inner, bits)
    spans = _covered(dealt, length, bits).groupBy("row").agg(F.collect_list("spans").alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for content, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist()):
                pairs = []
                for a, b in sorted(map(tuple, np.frombuffer(b"".join(found or []), np.int32).reshape(-1, 2).tolist())):
                    if pairs and a <= pairs[-1][1]:
                        pairs[-1][1] = max(b, pairs[-1][1])
                    else:
                        pairs.append([a, b])
                edges = [0, *(x for pair in pairs for x in pair), len(content)]
                sizes.append(len(content))
                removed.append([{"start": a, "end": b} for a, b in pairs])
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column("given"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    schema = T.StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return texts.join(spans, "row", "left").select("given", "text", "found").mapInArrow(cut, schema)
