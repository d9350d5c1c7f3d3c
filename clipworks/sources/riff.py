"""WAV files stored as bytes in a table, decoded to mono samples.

Recorders that lose power leave files whose header promises more than they hold, and editors add chunks of their own.
So the chunks are read here one by one: unknown ones are passed over, and a cut-off data chunk gives the whole frames that are there.
Only integer PCM of 8, 16 and 24 bits is accepted; anything else is an error with its reason, never a guess.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Samples handed back to Spark at once.
BATCH_SAMPLES = 1 << 22


def _chunks(content: bytes) -> dict[bytes, bytes]:
    """The first chunk of each name; the last one may be shorter than it claims."""
    found: dict[bytes, bytes] = {}
    at = 12
    while at + 8 <= len(content):
        size = int.from_bytes(content[at + 4 : at + 8], "little")
        found.setdefault(content[at : at + 4], content[at + 8 : at + 8 + size])
        at += 8 + size + size % 2
    return found


def read_pcm(content: bytes | None) -> tuple[int, np.ndarray]:
    """Sample rate and mono samples in [-1, 1) of one file: the mean over its channels.  ``ValueError`` says why there are none."""
    if content is None:
        raise ValueError("no content")
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("cut-off header" if len(content) < 12 else "not a RIFF/WAVE file")
    chunks = _chunks(content)
    form, data = chunks.get(b"fmt ", b""), chunks.get(b"data")
    if len(form) < 16:
        raise ValueError("no format chunk")
    if data is None:
        raise ValueError("no data chunk")
    kind, channels, rate, bits = (int.from_bytes(form[a:b], "little") for a, b in ((0, 2), (2, 4), (4, 8), (14, 16)))
    if kind != 1 or bits not in (8, 16, 24):
        raise ValueError(f"format {kind} with {bits} bits is not integer PCM of 8, 16 or 24 bits")
    if not channels or not 0 < rate < 1 << 31:
        raise ValueError(f"{channels} channels at {rate} samples a second")
    width = bits // 8
    frames = len(data) // (width * channels)
    raw = np.frombuffer(data, np.uint8, frames * channels * width).reshape(-1, width)
    if width == 1:
        values = raw[:, 0].astype(np.int32) - 128
    else:  # the highest byte carries the sign
        values = raw[:, -1].view(np.int8).astype(np.int32)
        for place in range(width - 2, -1, -1):
            values = values * 256 + raw[:, place]
    return rate, (values.reshape(-1, channels).mean(axis=1) / 2 ** (bits - 1)).astype(np.float32)


def decode_files(files: DataFrame) -> DataFrame:
    """``files`` with ``sample_rate, samples, error`` in place of ``content``.

    ``error`` is null for decoded files, whose samples may be empty; otherwise it tells the reason and the other two are null.
    """
    others = [f for f in files.schema.fields if f.name != "content"]
    names = [*(f.name for f in others), "sample_rate", "samples", "error"]

    def rows(batch: pa.RecordBatch, decoded: list[tuple]) -> pa.RecordBatch:
        rates, samples, errors = zip(*decoded)
        sizes = np.cumsum([0, *(0 if s is None else len(s) for s in samples)]).astype(np.int32)
        values = pa.array(np.concatenate([np.zeros(0, np.float32), *(s for s in samples if s is not None)]))
        lists = pa.ListArray.from_arrays(sizes, values, mask=pa.array([s is None for s in samples]))
        return pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(rates, pa.int32()), lists, pa.array(errors, pa.string())], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, decoded = 0, 0, []
            for at, content in enumerate(batch.column("content")):
                try:
                    rate, samples = read_pcm(content.as_py())
                    decoded.append((rate, samples, None))
                    held += len(samples)
                except ValueError as reason:
                    decoded.append((None, None, f"Error: {reason}"))
                if held >= BATCH_SAMPLES or at + 1 == len(batch):
                    yield rows(batch.slice(start, len(decoded)), decoded)
                    start, held, decoded = at + 1, 0, []

    added = T.StructType.fromDDL("sample_rate int, samples array<float>, error string")
    return files.mapInArrow(decode, T.StructType([*others, *added.fields]))
