"""Vectorised word splitting and hashing of text columns, shared by the corpus operators.

Texts arrive as Arrow string columns inside Spark tasks.  A batch is cut into slices of a few
megabytes, so memory stays bounded whatever the length of the texts; within a slice every
word gets a 64-bit hash from prefix sums of a polynomial over its bytes, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes inside words cut at white space.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes inside words made of ASCII letters, digits and everything beyond ASCII (texts are lower-cased first).
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random-looking 64-bit value per byte value.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        base = _BASE if kind == "up" else _INVERSE
        grown = np.full(size + size // 8, base, np.uint64)
        grown[0] = 1
        _powers[kind] = np.multiply.accumulate(grown)
    return _powers[kind][:size]


@dataclass
class Span:
    """A run of texts as one byte buffer; each text ends with a line feed that is not its own.

    ``first`` is the row of the first text in its batch; ``offsets`` has one entry more than
    there are texts.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Span]:
    """Cut a column into buffers of about ``most`` bytes; nulls are empty, a longer text is alone."""
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(before, before[at] + most, side="right")) - 1)
        part = pc.binary_join_element_wise(texts.slice(at, upto - at), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        yield Span(at, data, offsets - offsets[0])
        at = upto


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` takes the hash of any byte range."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal bytes, wherever they stand; not yet mixed."""
    return (sums[ends] - sums[starts]) * _power("down", len(sums))[starts]


@dataclass
class Words:
    """Words of a span: byte ranges, mixed hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(span: Span, inside: np.ndarray) -> Words:
    """The lower-cased words of a span; ``inside`` marks the bytes that belong to words."""
    data = LOWER[span.data]
    within = inside[data]
    edges = np.flatnonzero(within[1:] != within[:-1]) + 1
    if len(within) and within[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    hashes = mix(range_hash(prefix_hash(data), starts, ends))
    return Words(starts, ends, hashes, np.searchsorted(starts, span.offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words (they may cross texts; callers drop those)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + len(total)]
    return mix(total)
