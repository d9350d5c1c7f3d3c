"""Fill-in-middle training texts: a text is cut twice and its middle moved to the end.

A text is cut at line ends into prefix, middle and suffix.  Sentinels go in front of the three parts inside one
``bytearray``; neighbouring blocks then change places by three reversals, without a second copy of the text.  As rotations
can be inverted, the text comes back exactly from the output and its form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes swapped at once while a block is reversed, and bytes of text handed back to Spark at once.
SWAP_BYTES = 64 << 10
BATCH_BYTES = 8 << 20

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def reverse(data: np.ndarray) -> None:
    """Reverse a writable byte view in place, a bounded piece from either end at a time."""
    low, high = 0, len(data)
    while high - low > 1:
        size = min(SWAP_BYTES, (high - low) // 2)
        left = data[low : low + size].copy()
        data[low : low + size] = data[high - size : high][::-1]
        data[high - size : high] = left[::-1]
        low, high = low + size, high - size


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` in place."""
    view = np.frombuffer(data, np.uint8)
    reverse(view[start:middle])
    reverse(view[middle:end])
    reverse(view[start:end])


def characters(data: np.ndarray) -> int:
    """Code points of a piece of UTF-8."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


@dataclass(frozen=True)
class Infill:
    """How texts are cut and arranged.

    ``rate`` percent of the texts are arranged at all, ``suffix_first`` percent of these begin with the suffix.  All choices
    follow from ``seed`` and the id of a text.  No sentinel may begin as another ends, or it could appear where two parts meet.
    """

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if not all(marks) or len(set(marks)) < 3:
            raise ValueError("the three sentinels must differ and not be empty")
        for a in marks:
            for b in marks:
                if (a != b and a in b) or any(a.endswith(b[:size]) for size in range(1, len(b))):
                    raise ValueError(f"sentinels {a!r} and {b!r} overlap")

    def draws(self, key: str) -> list[int]:
        """Four numbers from 0 to 2**32 - 1 that depend on the seed and the id alone."""
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).digest()
        return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]

    def arrange(self, text: bytes, key: str) -> tuple[str, int, int | None, int | None, bytes]:
        """Form, lines, code points of prefix and middle, and the arranged text."""
        view = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(view == ord("\n")) + 1
        if len(view) and view[-1] != ord("\n"):
            ends = np.append(ends, len(view))
        first, second, share, order = self.draws(key)
        if not text or share % 100 >= self.rate or any(mark in text for mark in (self.prefix, self.suffix, self.middle)):
            return PLAIN, len(ends), None, None, text
        a, b = sorted(int(ends[cut - 1]) if cut else 0 for cut in (first % (len(ends) + 1), second % (len(ends) + 1)))
        data = bytearray(text)
        data[b:b] = self.suffix
        data[a:a] = self.middle
        data[:0] = self.prefix
        at_middle = len(self.prefix) + a
        at_suffix = at_middle + len(self.middle) + b - a
        form = SUFFIX_FIRST if order % 100 < self.suffix_first else PREFIX_FIRST
        rotate(data, 0 if form == SUFFIX_FIRST else at_middle, at_suffix, len(data))
        return form, len(ends), characters(view[:a]), characters(view[a:b]), bytes(data)

    def restore(self, output: bytes, form: str) -> bytes:
        """The text that ``arrange`` was given."""
        if form == PLAIN:
            return output
        data = bytearray(output)
        if form == SUFFIX_FIRST:
            rotate(data, 0, data.index(self.prefix), len(data))
        else:
            rotate(data, data.index(self.suffix), data.index(self.middle), len(data))
        for mark in (self.suffix, self.middle, self.prefix):
            at = data.index(mark)
            del data[at : at + len(mark)]
        return bytes(data)


def _pieces(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of bounded size; a longer text comes alone."""
    before = np.concatenate([[0], np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))])
    at = 0
    while at < len(batch):
        upto = max(at + 1, int(np.searchsorted(before, before[at] + BATCH_BYTES, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


_KIND = T.StructType().add("form", "string").add("lines", "long").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")


def arrange_texts(docs: DataFrame, infill: Infill = Infill()) -> DataFrame:
    """``docs`` with one struct column ``infill``: ``form, lines, prefix_chars, middle_chars, output``.

    Texts that are empty, hold a sentinel or are not drawn stay as they are (form ``plain``, null lengths); null texts count as
    empty, a null id as an empty one.  Rows that repeat an id and a text get equal results.  A column named ``infill`` is replaced.
    """
    docs = docs.drop("infill")

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _pieces(whole, pc.binary_length(whole.column("text"))):
                texts, ids = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").cast(pa.string()).to_pylist()
                rows = [infill.arrange(text or b"", key or "") for text, key in zip(texts, ids)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                columns[-1] = columns[-1].view(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, _KIND.names)], [*batch.schema.names, "infill"])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(arrange, T.StructType([*docs.schema.fields, T.StructField("infill", _KIND)]))


def restore_texts(arranged: DataFrame, infill: Infill = Infill()) -> DataFrame:
    """``arranged`` with a column ``restored``: the text rebuilt from ``infill.output`` and ``infill.form`` alone.

    ``infill`` must hold the sentinels that the texts were arranged with.  A column named ``restored`` is replaced.
    """
    arranged = arranged.drop("restored")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _pieces(whole, pc.binary_length(pc.struct_field(whole.column("infill"), "output"))):
                column = batch.column("infill")
                outputs, forms = pc.struct_field(column, "output").cast(pa.binary()).to_pylist(), pc.struct_field(column, "form").to_pylist()
                restored = pa.array(map(infill.restore, outputs, forms), pa.binary()).view(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])

    return arranged.mapInArrow(restore, T.StructType([*arranged.schema.fields, T.StructField("restored", T.StringType())]))
