"""Cepstral, contrast and pitch-class features of decoded clips, and rate conversion.

All of them share the framing of :mod:`clipworks.functions.spectral` (centred 2048-sample
frames, hop 512, periodic Hann taper) and run as vectorised numpy over one clip inside an
Arrow batch; the summaries over frames are Spark expressions.  Definitions:

* Cepstral coefficients: power spectrum -> 128 triangular mel filters (Slaney mel scale,
  each filter scaled to unit area) -> decibels (power floor 1e-10, cells more than 80 dB
  below the clip's loudest cell raised to that level) -> orthonormal DCT-II, first 13.
* Spectral contrast: magnitude spectrum cut into seven octave bands (0-200 Hz, then octaves
  from 200 Hz, the last open-ended); per band the mean of its strongest and of its weakest
  2 % of bins (at least one), each in decibels over the clip, and their difference.  The
  bands need a sample rate above 12.8 kHz.
* Chroma: power spectrum folded onto twelve pitch classes (C first) by Gaussian bumps one
  semitone wide around each class, weighted towards the octaves around C5 (A4 = 440 Hz, no
  tuning estimate), every frame scaled so its strongest class is 1 (silent frames stay 0).
* Resampling: band-limited, by zero-padding or truncating the clip's spectrum; the output
  holds ``ceil(n * new_rate / old_rate)`` samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions.parts import in_parts
from clipworks.functions.spectral import FRAME_LENGTH, frame_rms, frame_zcr, frames_of, periodic_hann, spectral_shape

N_MELS = 128
N_MFCC = 13
CONTRAST_BANDS = 6
CONTRAST_FMIN = 200.0
CONTRAST_QUANTILE = 0.02
N_CHROMA = 12
LOWEST_PITCH = 27.5
POWER_FLOOR = 1e-10
TOP_DB = 80.0

# Pitch-class names in the order of the chroma rows.
PITCH_CLASSES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]


def resample(x: np.ndarray, rate: float, new_rate: float) -> np.ndarray:
    """Band-limited rate conversion of one clip (spectrum padded with zeros or truncated).

    The Nyquist bin of an even-length spectrum is split between the two signed frequencies
    when the clip grows and rejoined when it shrinks, so a conversion up and back down
    returns the original samples.
    """
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    m = int(np.ceil(n * float(new_rate) / float(rate)))
    if n == 0 or m == n:
        return x.copy()
    spectrum = np.fft.rfft(x)
    kept = min(n, m)
    out = np.zeros(m // 2 + 1, dtype=complex)
    out[: kept // 2 + 1] = spectrum[: kept // 2 + 1]
    if kept % 2 == 0:
        out[kept // 2] *= 2.0 if m < n else 0.5
    return np.fft.irfft(out, m) * (m / n)


def _hz_to_mel(f: np.ndarray) -> np.ndarray:
    """Slaney mel scale: linear below 1 kHz (3 mels per 200 Hz), logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    log_step = np.log(6.4) / 27.0
    linear = f * 3.0 / 200.0
    return np.where(f >= 1000.0, 15.0 + np.log(np.maximum(f, 1e-10) / 1000.0) / log_step, linear)


def _mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    log_step = np.log(6.4) / 27.0
    return np.where(m >= 15.0, 1000.0 * np.exp((m - 15.0) * log_step), m * 200.0 / 3.0)


@lru_cache(maxsize=16)
def mel_filters(rate: float, n_fft: int = FRAME_LENGTH, n_mels: int = N_MELS) -> np.ndarray:
    """``n_mels`` x ``n_fft/2 + 1`` triangular filters from 0 Hz to the Nyquist frequency, unit area each."""
    bins = np.linspace(0.0, rate / 2.0, n_fft // 2 + 1)
    edges = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(rate / 2.0), n_mels + 2))
    lower, centre, upper = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    rising = (bins[None, :] - lower) / (centre - lower)
    falling = (upper - bins[None, :]) / (upper - centre)
    return np.maximum(0.0, np.minimum(rising, falling)) * (2.0 / (upper - lower))


@lru_cache(maxsize=4)
def dct_matrix(n_in: int = N_MELS, n_out: int = N_MFCC) -> np.ndarray:
    """Rows of the orthonormal DCT-II: ``n_out`` x ``n_in``."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    basis = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * np.sqrt(2.0 / n_in)
    basis[0] *= np.sqrt(0.5)
    return basis


def to_db(power: np.ndarray) -> np.ndarray:
    """10*log10 with a floor, cells more than ``TOP_DB`` below the array's maximum raised to it."""
    db = 10.0 * np.log10(np.maximum(power, POWER_FLOOR))
    return np.maximum(db, db.max() - TOP_DB) if db.size else db


def power_spectra(frames: np.ndarray) -> np.ndarray:
    """|DFT|^2 of each Hann-tapered frame (frames x bins)."""
    return np.abs(np.fft.rfft(frames * periodic_hann(frames.shape[1]), axis=1)) ** 2


def mfcc(power: np.ndarray, rate: float, n_mfcc: int = N_MFCC) -> np.ndarray:
    """Cepstral coefficients, ``n_mfcc`` x frames."""
    mel = power @ mel_filters(float(rate), 2 * (power.shape[1] - 1)).T
    return dct_matrix(mel.shape[1], n_mfcc) @ to_db(mel).T


@lru_cache(maxsize=16)
def contrast_bands(rate: float, n_fft: int = FRAME_LENGTH) -> tuple[tuple[int, int, int], ...]:
    """First bin, bin after the last, and bins in the peak (and valley) of each band.

    The first band lies below ``CONTRAST_FMIN``; each other one is the octave from its lower edge up to, but
    without, the next edge.
    """
    edges = [0.0] + [CONTRAST_FMIN * 2.0**k for k in range(CONTRAST_BANDS + 1)]
    if edges[-2] >= rate / 2:
        raise ValueError(f"spectral contrast bands up to {edges[-2]:.0f} Hz need a sample rate above {2 * edges[-2]:.0f}")
    bins = [min(int(np.ceil(edge * n_fft / rate)), n_fft // 2 + 1) for edge in edges]
    return tuple((low, high, max(1, int(CONTRAST_QUANTILE * (high - low)))) for low, high in zip(bins, bins[1:]))


def spectral_contrast(magnitude: np.ndarray, rate: float) -> np.ndarray:
    """Contrast in decibels, 7 x frames."""
    peaks, valleys = [], []
    for low, high, take in contrast_bands(float(rate), 2 * (magnitude.shape[1] - 1)):
        ordered = np.sort(magnitude[:, low:high], axis=1)
        valleys.append(ordered[:, :take].mean(axis=1))
        peaks.append(ordered[:, -take:].mean(axis=1))
    return to_db(np.asarray(peaks)) - to_db(np.asarray(valleys))


@lru_cache(maxsize=16)
def pitch_classes(rate: float, n_fft: int = FRAME_LENGTH) -> np.ndarray:
    """The pitch class (C is 0) nearest to each spectrum bin's frequency, -1 below the lowest piano key."""
    hz = np.arange(n_fft // 2 + 1) * rate / n_fft
    audible = hz >= LOWEST_PITCH
    semitones = np.rint(N_CHROMA * np.log2(np.where(audible, hz, 440.0) / 440.0)).astype(int)
    return np.where(audible, (semitones + 9) % N_CHROMA, -1)


def chroma(power: np.ndarray, rate: float) -> np.ndarray:
    """Pitch-class energies, 12 x frames, each frame scaled to a maximum of 1."""
    own = pitch_classes(float(rate), 2 * (power.shape[1] - 1))
    raw = np.stack([power[:, own == k].sum(axis=1) for k in range(N_CHROMA)])
    top = raw.max(axis=0, keepdims=True)
    return np.where(top > 0, raw / np.where(top > 0, top, 1.0), 0.0)


def _framewise(frames: np.ndarray, power: np.ndarray, rate: float) -> dict:
    """RMS, zero-crossing rate, centroid, roll-off and bandwidth per frame."""
    centroid, rolloff, bandwidth = spectral_shape(np.sqrt(power), rate)
    return {"rms": frame_rms(frames), "zcr": frame_zcr(frames), "centroid": centroid, "rolloff": rolloff, "bandwidth": bandwidth}


SERIES = T.ArrayType(T.DoubleType())
MATRIX = T.ArrayType(T.ArrayType(T.DoubleType()))


def _matrix_udf(compute):
    """Factory of Arrow-batched per-clip functions returning a (rows x frames) matrix; null for empty clips.

    With ``new_rate`` each clip is converted inside the same Python pass, so its samples
    cross the Arrow boundary once.
    """

    def make(new_rate: float | None = None):
        def one(x, rate):
            if x is None or len(x) == 0 or rate is None or rate <= 0:
                return None
            y, r = np.asarray(x, dtype=np.float64), float(rate)
            if new_rate is not None:
                y, r = resample(y, r, new_rate).astype(np.float32).astype(np.float64), float(new_rate)
            return compute(frames_of(y), r).tolist()

        @F.pandas_udf(MATRIX)
        def per_clip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for samples, rate in in_parts(batches):
                yield pd.Series([one(x, r) for x, r in zip(samples, rate)])

        return per_clip

    return make


mfcc_frames = _matrix_udf(lambda fr, rate: mfcc(power_spectra(fr), rate))
contrast_frames = _matrix_udf(lambda fr, rate: spectral_contrast(np.sqrt(power_spectra(fr)), rate))
chroma_frames = _matrix_udf(lambda fr, rate: chroma(power_spectra(fr), rate))


@F.pandas_udf(T.ArrayType(T.FloatType()))
def resampled(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Each clip converted to ``new_rate`` (float32 samples); null stays null."""
    for samples, rate, new_rate in in_parts(batches):
        out = []
        for x, r, n in zip(samples, rate, new_rate):
            if x is None or r is None or r <= 0:
                out.append(None)
            else:
                out.append(resample(np.asarray(x, dtype=np.float64), float(r), float(n)).astype(np.float32))
        yield pd.Series(out)


DESCRIPTORS = T.StructType(
    [
        T.StructField("n_samples", T.IntegerType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
        T.StructField("rms", SERIES),
        T.StructField("zcr", SERIES),
        T.StructField("centroid", SERIES),
        T.StructField("rolloff", SERIES),
        T.StructField("bandwidth", SERIES),
        T.StructField("mfcc", MATRIX),
        T.StructField("contrast", MATRIX),
        T.StructField("chroma", MATRIX),
        T.StructField("peak_hz", T.DoubleType()),
    ]
)


def describe(x, rate, new_rate: float, seconds: float) -> dict:
    """Every per-frame series of one clip after cutting it to ``seconds`` and converting it to ``new_rate``.

    ``samples`` carries the clip's mean, population std, max, min and median (five values);
    ``peak_hz`` is the strongest frequency of the unwindowed spectrum's lower half.
    """
    if x is None or len(x) == 0 or rate is None or rate <= 0:
        return {k: None for k in DESCRIPTORS.names}
    x = np.asarray(x, dtype=np.float64)[: int(np.floor(seconds * rate))]
    y = resample(x, float(rate), new_rate).astype(np.float32).astype(np.float64)
    fr = frames_of(y)
    power = power_spectra(fr)
    out = {k: v.tolist() for k, v in _framewise(fr, power, new_rate).items()}
    whole = np.abs(np.fft.rfft(y))[: len(y) // 2] if len(y) >= 2 else np.zeros(1)
    out.update(
        n_samples=len(y),
        samples=[float(y.mean()), float(y.std()), float(y.max()), float(y.min()), float(np.median(y))],
        mfcc=mfcc(power, new_rate).tolist(),
        contrast=spectral_contrast(np.sqrt(power), new_rate).tolist(),
        chroma=chroma(power, new_rate).tolist(),
        peak_hz=float(np.argmax(whole)) * new_rate / len(y),
    )
    return out


def descriptor_udf(new_rate: float, seconds: float):
    """Arrow-batched :func:`describe` at a fixed target rate and length."""

    @F.pandas_udf(DESCRIPTORS)
    def per_clip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for samples, rate in in_parts(batches):
            yield pd.DataFrame([describe(x, r, new_rate, seconds) for x, r in zip(samples, rate)], columns=DESCRIPTORS.names)

    return per_clip
