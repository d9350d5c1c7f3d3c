"""Decode a folder of WAV clips into the waveform table, and read the live settings file.

The folder is scanned with ``binaryFile`` (each file one row, small files packed into one
task up to the scan's partition size); each file's bytes are decoded by a small stdlib
``wave`` + numpy helper inside an Arrow batch.  The result has the layout of
``clip_waves``: ``clip_id`` (the file name), ``sample_rate``, mono float32 ``samples`` in
[-1, 1) and ``error``.  A file that cannot be decoded keeps its row with null samples and an
``Error: ...`` message; a file that decodes to no samples keeps an empty array, which the
decode check reports as Corrupted.
"""

from __future__ import annotations

import io
import wave
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions.parts import in_parts


DECODED = T.StructType(
    [
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("samples", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)


def _pcm_to_float(raw: bytes, width: int) -> np.ndarray:
    """Little-endian PCM frames of ``width`` bytes per sample to floats in [-1, 1)."""
    if width == 1:
        return (np.frombuffer(raw, dtype=np.uint8).astype(np.float32) - 128.0) / 128.0
    if width == 2:
        return np.frombuffer(raw, dtype="<i2").astype(np.float32) / 32768.0
    if width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        return (np.where(v >= 1 << 23, v - (1 << 24), v) / float(1 << 23)).astype(np.float32)
    if width == 4:
        return (np.frombuffer(raw, dtype="<i4").astype(np.float64) / float(1 << 31)).astype(np.float32)
    raise ValueError(f"unsupported sample width {width}")


def _read_pcm(content: bytes, max_seconds: float | None) -> tuple[int, int, np.ndarray]:
    """Rate, channels and interleaved floats of an integer-PCM WAV file (stdlib reader)."""
    with wave.open(io.BytesIO(content)) as w:
        channels, width, rate = w.getnchannels(), w.getsampwidth(), w.getframerate()
        frames = w.getnframes() if max_seconds is None else min(w.getnframes(), int(max_seconds * rate))
        raw = w.readframes(frames)
    usable = len(raw) // (width * channels) * (width * channels)
    return rate, channels, _pcm_to_float(raw[:usable], width)


def _read_float(content: bytes, max_seconds: float | None) -> tuple[int, int, np.ndarray]:
    """Rate, channels and interleaved floats of an IEEE-float WAV file (format 3, 32 or 64 bit),
    read from its RIFF chunks; the fallback for files the integer-PCM reader refuses."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("not a RIFF/WAVE file")
    fmt, data, pos = None, None, 12
    while pos + 8 <= len(content):
        tag, size = content[pos : pos + 4], int.from_bytes(content[pos + 4 : pos + 8], "little")
        body = content[pos + 8 : pos + 8 + size]
        if tag == b"fmt ":
            fmt = body
        elif tag == b"data":
            data = body
        pos += 8 + size + (size & 1)
    if fmt is None or data is None:
        raise ValueError("missing fmt or data chunk")
    code, channels, rate = (int.from_bytes(fmt[a:b], "little") for a, b in ((0, 2), (2, 4), (4, 8)))
    bits = int.from_bytes(fmt[14:16], "little")
    if code == 0xFFFE and len(fmt) >= 26:
        code = int.from_bytes(fmt[24:26], "little")
    if code != 3 or bits not in (32, 64):
        raise ValueError(f"unsupported WAV format {code} with {bits} bits")
    x = np.frombuffer(data[: len(data) // (bits // 8) * (bits // 8)], dtype="<f4" if bits == 32 else "<f8")
    x = x[: len(x) // channels * channels]
    if max_seconds is not None:
        x = x[: int(max_seconds * rate) * channels]
    return rate, channels, x.astype(np.float32)


def decode_wav(content: bytes | None, max_seconds: float | None = None) -> dict:
    """One file's rate, mono samples (channel mean) and error, as a row of :data:`DECODED`.

    Integer PCM goes through the stdlib reader; a file it refuses is tried as IEEE-float WAV;
    when both fail the row carries both messages.
    """
    if content is None:
        return {"sample_rate": None, "samples": None, "error": "Error: no content"}
    try:
        rate, channels, x = _read_pcm(content, max_seconds)
    except Exception as first:
        try:
            rate, channels, x = _read_float(content, max_seconds)
        except Exception as second:
            return {"sample_rate": None, "samples": None, "error": f"Error: {first}; {second}"}
    if channels > 1:
        x = x.reshape(-1, channels).mean(axis=1).astype(np.float32)
    return {"sample_rate": int(rate), "samples": x, "error": None}


def decode_udf(max_seconds: float | None = None):
    """Arrow-batched :func:`decode_wav` over a binary column."""

    @F.pandas_udf(DECODED)
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for (content,) in in_parts(batches):
            yield pd.DataFrame([decode_wav(c, max_seconds) for c in content], columns=DECODED.names)

    return decode


def decode_clips(spark: SparkSession, root: str, glob: str = "*.wav", max_seconds: float | None = None) -> DataFrame:
    """Every file below ``root`` matching ``glob`` decoded to ``(clip_id, path, sample_rate, samples, error)``.

    ``max_seconds`` decodes only each file's head, as a quick readability probe does.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root.rstrip("/"))
    )
    decoded = files.select("path", decode_udf(max_seconds)("content").alias("d"))
    return decoded.select(
        F.element_at(F.split("path", "/"), -1).alias("clip_id"),
        "path",
        F.col("d.sample_rate").alias("sample_rate"),
        F.col("d.samples").alias("samples"),
        F.col("d.error").alias("error"),
    )


def read_live_settings(spark: SparkSession, path: str) -> DataFrame:
    """The live detector's JSON settings file as a one-row table of its sections."""
    raw = spark.read.option("multiLine", True).json(path)
    top = raw.columns[0] if len(raw.columns) == 1 else None
    return raw.select(f"{top}.*") if top else raw
