"""Framed signal features computed per clip inside Arrow batches.

Framing (centred: ``frame_length // 2`` zeros on each side, one frame per ``hop`` samples)
and the FFT of a periodic Hann-tapered frame are vectorised numpy over a clip; the helpers
return per-frame values as arrays, and the summaries over frames are Spark expressions.
Nothing here shuffles: each clip is processed where its row already is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions import signal as S
from clipworks.functions.parts import in_parts

FRAME_LENGTH = 2048
HOP = 512
ROLLOFF_SHARE = 0.85


def frames_of(x: np.ndarray, frame_length: int = FRAME_LENGTH, hop: int = HOP) -> np.ndarray:
    """Centred frames of ``x``: frame k covers padded positions [k*hop, k*hop + frame_length), k = 0..n//hop."""
    half = frame_length // 2
    padded = np.concatenate([np.zeros(half), x.astype(np.float64), np.zeros(half)])
    n_frames = len(x) // hop + 1
    need = (n_frames - 1) * hop + frame_length
    if len(padded) < need:
        padded = np.concatenate([padded, np.zeros(need - len(padded))])
    view = np.lib.stride_tricks.sliding_window_view(padded, frame_length)
    return view[: (n_frames - 1) * hop + 1 : hop]


def periodic_hann(n: int) -> np.ndarray:
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def frame_magnitudes(frames: np.ndarray) -> np.ndarray:
    """|DFT| of each Hann-tapered frame, bins 0 .. frame_length/2."""
    return np.abs(np.fft.rfft(frames * periodic_hann(frames.shape[1]), axis=1))


def frame_rms(frames: np.ndarray) -> np.ndarray:
    return np.sqrt(np.mean(frames * frames, axis=1))


def frame_zcr(frames: np.ndarray) -> np.ndarray:
    positive = frames >= 0
    return np.count_nonzero(positive[:, 1:] != positive[:, :-1], axis=1) / frames.shape[1]


def spectral_shape(mag: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per-frame centroid, roll-off frequency and bandwidth; 0 for frames whose magnitudes sum to 0."""
    n_fft = 2 * (mag.shape[1] - 1)
    freqs = np.arange(mag.shape[1]) * rate / n_fft
    total = mag.sum(axis=1)
    live = total > 0
    safe = np.where(live, total, 1.0)
    centroid = np.where(live, (mag * freqs).sum(axis=1) / safe, 0.0)
    reached = np.cumsum(mag, axis=1) >= ROLLOFF_SHARE * total[:, None]
    rolloff = np.where(live, freqs[np.argmax(reached, axis=1)], 0.0)
    weights = mag / safe[:, None]
    spread = (weights * (freqs[None, :] - centroid[:, None]) ** 2).sum(axis=1)
    bandwidth = np.where(live, np.sqrt(spread), 0.0)
    return centroid, rolloff, bandwidth


FRAME_FEATURES = T.StructType(
    [
        T.StructField("rms", T.ArrayType(T.DoubleType())),
        T.StructField("zcr", T.ArrayType(T.DoubleType())),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("rolloff", T.ArrayType(T.DoubleType())),
        T.StructField("bandwidth", T.ArrayType(T.DoubleType())),
    ]
)


def _features_of(x, rate) -> dict:
    if x is None or len(x) == 0 or rate is None:
        return {k: None for k in FRAME_FEATURES.names}
    fr = frames_of(np.asarray(x, dtype=np.float64))
    centroid, rolloff, bandwidth = spectral_shape(frame_magnitudes(fr), float(rate))
    return {
        "rms": frame_rms(fr).tolist(),
        "zcr": frame_zcr(fr).tolist(),
        "centroid": centroid.tolist(),
        "rolloff": rolloff.tolist(),
        "bandwidth": bandwidth.tolist(),
    }


@F.pandas_udf(FRAME_FEATURES)
def frame_features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Per-frame RMS, zero-crossing rate, spectral centroid, roll-off and bandwidth of each clip."""
    for samples, rate in in_parts(batches):
        yield pd.DataFrame([_features_of(x, r) for x, r in zip(samples, rate)], columns=FRAME_FEATURES.names)


PEAK = T.StructType([T.StructField("peak_bin", T.IntegerType()), T.StructField("peak_magnitude", T.DoubleType())])


def _peak_of(x) -> dict:
    if x is None or len(x) < 2:
        return {"peak_bin": None, "peak_magnitude": None}
    mag = np.abs(np.fft.rfft(np.asarray(x, dtype=np.float64)))[: len(x) // 2]
    b = int(np.argmax(mag))
    return {"peak_bin": b, "peak_magnitude": float(mag[b])}


@F.pandas_udf(PEAK)
def whole_clip_peak(samples: pd.Series) -> pd.DataFrame:
    """Strongest bin of the lower half of the clip's unwindowed spectrum (lowest bin on ties)."""
    return pd.DataFrame([_peak_of(x) for x in samples], columns=PEAK.names)


def four_stats(values: Column, prefix: str) -> list[Column]:
    """Mean, population std, max and min of an array of per-frame values (Spark expressions)."""
    m = S.mean(values)
    return [
        m.alias(f"{prefix}_mean"),
        S.std_pop(values, m).alias(f"{prefix}_std"),
        F.array_max(values).alias(f"{prefix}_max"),
        F.array_min(values).alias(f"{prefix}_min"),
    ]


def stat_struct(values: Column) -> Column:
    """``struct(mean, std, max, min)`` of an array of per-frame values (population std)."""
    m = S.mean(values)
    return F.struct(
        m.alias("mean"), S.std_pop(values, m).alias("std"), F.array_max(values).alias("max"), F.array_min(values).alias("min")
    )


def row_stats(matrix: Column, index: str) -> Column:
    """Per row of a (rows x frames) matrix, ``struct(index, mean, std, max, min)``; an array of structs."""
    return F.transform(matrix, lambda row, i: F.struct(i.alias(index), *[stat_struct(row)[k].alias(k) for k in ("mean", "std", "max", "min")]))


def stat_values(values: Column) -> Column:
    """``[mean, std, max, min]`` of an array of per-frame values."""
    s = stat_struct(values)
    return F.array(s["mean"], s["std"], s["max"], s["min"])
