"""Spectral features against a direct (brute-force) DFT of made-up test tones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clipworks.functions import spectral as SP


def _direct_magnitudes(frame: np.ndarray) -> np.ndarray:
    n = len(frame)
    w = np.array([0.5 - 0.5 * math.cos(2 * math.pi * i / n) for i in range(n)])
    x = frame * w
    k = np.arange(n // 2 + 1)[:, None]
    t = np.arange(n)[None, :]
    re = (x * np.cos(2 * math.pi * k * t / n)).sum(axis=1)
    im = (x * np.sin(2 * math.pi * k * t / n)).sum(axis=1)
    return np.sqrt(re * re + im * im)


def _direct_features(x: np.ndarray, rate: float):
    half = 1024
    padded = [0.0] * half + list(x) + [0.0] * half
    out = []
    for k in range(len(x) // 512 + 1):
        frame = np.array((padded[k * 512 : k * 512 + 2048] + [0.0] * 2048)[:2048])
        mag = _direct_magnitudes(frame)
        f = np.arange(len(mag)) * rate / 2048
        total = mag.sum()
        if total == 0:
            out.append((0.0, 0.0, 0.0))
            continue
        c = (f * mag).sum() / total
        run, roll = 0.0, 0.0
        for b, m in enumerate(mag):
            run += m
            if run >= 0.85 * total:
                roll = f[b]
                break
        bw = math.sqrt(((mag / total) * (f - c) ** 2).sum())
        out.append((c, roll, bw))
    return out


@pytest.mark.parametrize("n", [700, 2048, 3001])
def test_spectral_features_match_direct_dft(n):
    rate = 4000.0
    t = np.arange(n) / rate
    # Made-up test tone: 440 Hz plus a weaker 1250 Hz partial.
    x = (0.5 * np.sin(2 * math.pi * 440 * t) + 0.1 * np.sin(2 * math.pi * 1250 * t)).astype(np.float32)
    got = SP._features_of(x, rate)
    want = _direct_features(x.astype(np.float64), rate)
    assert len(got["centroid"]) == len(want) == n // 512 + 1
    for (c, r, b), gc, gr, gb in zip(want, got["centroid"], got["rolloff"], got["bandwidth"]):
        assert math.isclose(gc, c, rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(gb, b, rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(gr, r, rel_tol=0, abs_tol=rate / 2048 + 1e-9)


def test_silent_frames_give_zero():
    got = SP._features_of(np.zeros(1000, dtype=np.float32), 2000.0)
    assert set(got["centroid"]) == {0.0} and set(got["rolloff"]) == {0.0} and set(got["bandwidth"]) == {0.0}


def test_peak_bin_of_whole_clip():
    n, rate = 1000, 2000.0
    x = np.sin(2 * math.pi * 250 * np.arange(n) / rate)
    p = SP._peak_of(x)
    assert p["peak_bin"] == 125
    k = np.arange(n // 2)[:, None]
    t = np.arange(n)[None, :]
    mags = np.abs((x * np.exp(-2j * math.pi * k * t / n)).sum(axis=1))
    assert p["peak_bin"] == int(np.argmax(mags))
    assert math.isclose(p["peak_magnitude"], mags.max(), rel_tol=1e-9)


def test_peak_ties_take_the_lowest_bin():
    assert SP._peak_of(np.zeros(8))["peak_bin"] == 0
