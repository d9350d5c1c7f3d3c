"""Frame embeddings of fixed-length clips from a user-supplied audio network.

The network is given as a loader, a zero-argument callable returning a function that maps
one clip (float32 numpy samples) to a 2-D array of frame embeddings.  The loader runs once
per task inside an iterator-style Arrow function, so a heavy model is built once and then
fed batch after batch of clips; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions.parts import in_parts
from clipworks.functions.timbre import resample

EmbedFn = Callable[[np.ndarray], np.ndarray]

FRAMES = T.ArrayType(T.ArrayType(T.FloatType()))


def _frames(embed: EmbedFn, x) -> list | None:
    """The network's frames for one clip, or null when the clip is missing or the network fails on it."""
    if x is None:
        return None
    try:
        out = np.asarray(embed(np.asarray(x, dtype=np.float32)), dtype=np.float32)
    except Exception:
        return None
    if out.ndim != 2 or out.shape[0] == 0:
        return None
    return [row.tolist() for row in out]


def frame_embedding_udf(load_network: Callable[[], EmbedFn]):
    """Arrow-batched network call: array of frame vectors per clip, the network loaded once per task."""

    @F.pandas_udf(FRAMES)
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = load_network()
        for (samples,) in in_parts(batches):
            yield pd.Series([_frames(network, x) for x in samples])

    return embed


def frame_embeddings(clips: DataFrame, load_network: Callable[[], EmbedFn]) -> DataFrame:
    """``(clip_id, frame_no, embedding)``: one row per frame the network returns for each clip.

    Clips the network fails on, or that have no samples, give no rows; they are what
    :func:`clipworks.operators.embeddings.failed_embeddings` reports downstream.
    """
    embedded = clips.select("clip_id", frame_embedding_udf(load_network)("samples").alias("_frames"))
    return embedded.select("clip_id", F.posexplode("_frames").alias("frame_no", "embedding")).select(
        "clip_id", F.col("frame_no").cast("int").alias("frame_no"), "embedding"
    )


def fixed_clip(x, rate, new_rate: float, seconds: float, normalise_above: float = 1.0) -> np.ndarray | None:
    """One decoded clip as the network's input: its first ``seconds`` at its own rate, converted
    to ``new_rate``, divided by its peak when louder than ``normalise_above``, zero padded or cut
    to exactly ``floor(seconds * new_rate)`` float32 samples."""
    if x is None or rate is None or rate <= 0 or len(x) == 0:
        return None
    head = np.asarray(x, dtype=np.float64)[: int(np.floor(seconds * rate))]
    y = resample(head, float(rate), float(new_rate)).astype(np.float32)
    peak = float(np.abs(y).max()) if len(y) else 0.0
    if peak > normalise_above:
        y = (y.astype(np.float64) / float(np.float32(peak))).astype(np.float32)
    length = int(np.floor(seconds * new_rate))
    out = np.zeros(length, dtype=np.float32)
    out[: min(length, len(y))] = y[:length]
    return out


def clip_embedding_udf(load_network: Callable[[], EmbedFn], new_rate: float, seconds: float):
    """Arrow-batched: decoded clip -> fixed network input -> frame vectors, in one Python pass per batch."""

    @F.pandas_udf(FRAMES)
    def embed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        network = load_network()
        for samples, rates in in_parts(batches):
            yield pd.Series([_frames(network, fixed_clip(x, r, new_rate, seconds)) for x, r in zip(samples, rates)])

    return embed


def clip_frame_embeddings(waves: DataFrame, load_network: Callable[[], EmbedFn], rate: int = 16000, seconds: float = 3.0) -> DataFrame:
    """``(clip_id, frame_no, embedding)`` of decoded clips, each prepared by :func:`fixed_clip` and embedded.

    The same result as :func:`frame_embeddings` over clips converted and fixed in Spark, with
    each clip's samples sent to Python once instead of three times.
    """
    embedded = waves.select("clip_id", clip_embedding_udf(load_network, float(rate), float(seconds))("samples", "sample_rate").alias("_frames"))
    return embedded.select("clip_id", F.posexplode("_frames").alias("frame_no", "embedding")).select(
        "clip_id", F.col("frame_no").cast("int").alias("frame_no"), "embedding"
    )
