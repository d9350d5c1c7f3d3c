"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

A long text is halved until its parts are short, the parts are encoded, and neighbours are joined:
a window around their border is encoded anew and grows until both of its ends are stable cuts.
A cut between a visible character and a following blank or line feed is stable: the split pattern has
no lookbehind, white space starts a new match there, and merges never cross matches.  Tokens
outside the window are then those of the whole text.  Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
FIRST_WINDOW = 64

_STABLE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class TreeCodec:
    """Encodes texts to token ids and ids back to bytes, by halves."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf: int = LEAF_CHARS, window: int = FIRST_WINDOW):
        self.leaf, self.window = leaf, window
        self._encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        return self._node(text, 0, len(text))

    def _node(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self._encode(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._node(text, start, middle), self._node(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        size, low, high = self.window, None, None
        while low is None or high is None:
            if low is None:
                low = self._cut_before(text, max(start, middle - size), middle, start)
            if high is None:
                high = self._cut_after(text, middle, min(end, middle + size), end)
            size *= 4
        keep = self._tokens_in(reversed(left), len(text[low:middle].encode()))
        drop = self._tokens_in(right, len(text[middle:high].encode()))
        return left[: len(left) - keep] + self._encode(text[low:high]) + right[drop:]

    def _cut_before(self, text: str, low: int, middle: int, start: int) -> int | None:
        for at in range(middle - 1, low, -1):
            if text[at] in " \n" and not text[at - 1].isspace():
                return at
        return start if low == start else None

    def _cut_after(self, text: str, middle: int, high: int, end: int) -> int | None:
        found = _STABLE_CUT.search(text, middle + 1, high)
        if found and found.start() < high:
            return found.start()
        return end if high == end else None

    def _tokens_in(self, ids, size: int) -> int:
        """How many tokens from the border make up ``size`` bytes."""
        count = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.tokens[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with the columns ``token_ids`` (array<int>) and ``decoded`` (the bytes the ids stand for).

    Null texts count as empty and have no tokens.  Columns of ``docs`` with these names are replaced.
    The vocabulary file is read once, where the job starts, and sent to the tasks.
    """
    docs = docs.drop("token_ids", "decoded")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [codec.encode(text) if text else [] for text in batch.column("text").to_pylist()]
                decoded = pa.array(map(codec.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32())), decoded], [*batch.schema.names, "token_ids", "decoded"])

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    return docs.mapInArrow(encode, schema)
