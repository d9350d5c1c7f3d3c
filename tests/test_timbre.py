"""Cepstral coefficients, spectral contrast, chroma, rate conversion and the hand-made vector,
against direct (loop-by-loop) statements of their definitions on made-up test tones."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipworks.functions import timbre as TB
from clipworks.functions.spectral import frames_of
from clipworks.plans import cleaning, features


def _direct_spectrum(frame: np.ndarray) -> np.ndarray:
    """Complex DFT bins 0..n/2 of a Hann-tapered frame, summed term by term."""
    n = len(frame)
    w = np.array([0.5 - 0.5 * math.cos(2 * math.pi * i / n) for i in range(n)])
    k = np.arange(n // 2 + 1)[:, None]
    t = np.arange(n)[None, :]
    return ((frame * w)[None, :] * np.exp(-2j * math.pi * k * t / n)).sum(axis=1)


def _direct_power(x: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(1024), x, np.zeros(2048)])
    return np.array([np.abs(_direct_spectrum(padded[k * 512 : k * 512 + 2048])) ** 2 for k in range(len(x) // 512 + 1)])


def _mel(f: float) -> float:
    return f * 3 / 200 if f < 1000 else 15 + math.log(f / 1000) * 27 / math.log(6.4)


def _hz(m: float) -> float:
    return m * 200 / 3 if m < 15 else 1000 * math.exp((m - 15) * math.log(6.4) / 27)


def _direct_mfcc(x: np.ndarray, rate: float) -> np.ndarray:
    power = _direct_power(x)
    n_bins = power.shape[1]
    top = _mel(rate / 2)
    edges = [_hz(top * i / 129) for i in range(130)]
    mel = np.zeros((power.shape[0], 128))
    for m in range(128):
        lo, c, hi = edges[m], edges[m + 1], edges[m + 2]
        for b in range(n_bins):
            f = b * rate / 2048
            w = max(0.0, min((f - lo) / (c - lo), (hi - f) / (hi - c))) * 2 / (hi - lo)
            if w:
                mel[:, m] += w * power[:, b]
    db = 10 * np.log10(np.maximum(mel, 1e-10))
    db = np.maximum(db, db.max() - 80)
    out = np.zeros((13, power.shape[0]))
    for k in range(13):
        scale = math.sqrt(1 / 128) if k == 0 else math.sqrt(2 / 128)
        for n in range(128):
            out[k] += scale * math.cos(math.pi * k * (2 * n + 1) / 256) * db[:, n]
    return out


def _tone(freqs, rate, n, amp=0.3):
    t = np.arange(n) / rate
    return sum(amp * np.sin(2 * math.pi * f * t) for f in freqs)


def test_mfcc_matches_direct_definition():
    rate = 4000.0
    x = _tone([440, 1130], rate, 1500)
    got = TB.mfcc(TB.power_spectra(frames_of(x)), rate)
    want = _direct_mfcc(x, rate)
    assert got.shape == want.shape == (13, 1500 // 512 + 1)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_contrast_matches_direct_definition():
    rate = 22050.0
    x = _tone([300, 2500, 7000], rate, 3000) + 0.01 * np.random.default_rng(5).standard_normal(3000)
    mag = np.abs(np.array([_direct_spectrum(f) for f in frames_of(x)]))
    freqs = [b * rate / 2048 for b in range(1025)]
    edges = [0.0, 200.0, 400.0, 800.0, 1600.0, 3200.0, 6400.0, 12800.0]
    peaks, valleys = [], []
    for k in range(7):
        used = [b for b in range(1025) if edges[k] <= freqs[b] < edges[k + 1]]
        take = max(1, int(0.02 * len(used)))
        pk, vl = [], []
        for frame in mag:
            values = sorted(frame[b] for b in used)
            vl.append(sum(values[:take]) / take)
            pk.append(sum(values[-take:]) / take)
        peaks.append(pk)
        valleys.append(vl)

    def db(a):
        d = 10 * np.log10(np.maximum(np.array(a), 1e-10))
        return np.maximum(d, d.max() - 80)

    want = db(peaks) - db(valleys)
    got = TB.spectral_contrast(mag, rate)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_contrast_needs_a_high_rate():
    with pytest.raises(ValueError):
        TB.contrast_bands(4000.0)


@pytest.mark.parametrize("freq,name", [(261.63, "C"), (440.0, "A"), (392.0, "G"), (311.13, "D#")])
def test_chroma_of_a_pure_tone_peaks_at_its_pitch_class(freq, name):
    rate = 22050.0
    c = TB.chroma(TB.power_spectra(frames_of(_tone([freq], rate, 8192))), rate)
    assert c.shape[0] == 12
    assert np.allclose(c.max(axis=0), 1.0)
    assert TB.PITCH_CLASSES[int(np.argmax(c[:, 4:-4].mean(axis=1)))] == name


def test_chroma_of_silence_is_zero():
    c = TB.chroma(TB.power_spectra(frames_of(np.zeros(3000))), 2000.0)
    assert not c.any()


def test_every_bin_goes_to_its_nearest_pitch_class():
    own = TB.pitch_classes(8000.0, 2048)
    assert own[0] == -1
    assert TB.PITCH_CLASSES[own[round(440 * 2048 / 8000)]] == "A"
    assert TB.PITCH_CLASSES[own[round(523.25 * 2048 / 8000)]] == "C"


def test_a_tone_raises_the_contrast_of_its_octave():
    rate = 22050.0
    mag = np.sqrt(TB.power_spectra(frames_of(_tone([1200.0], rate, 8192))))
    assert int(np.argmax(TB.spectral_contrast(mag, rate)[:, 4:-4].mean(axis=1))) == 3  # 800 to 1600 Hz


def test_resample_round_trip_is_exact_for_whole_ratios():
    x = np.random.default_rng(1).standard_normal(4000)
    for factor in (2, 4, 8):
        up = TB.resample(x, 2000, 2000 * factor)
        assert len(up) == 4000 * factor
        assert np.allclose(TB.resample(up, 2000 * factor, 2000), x, atol=1e-10)


@pytest.mark.parametrize("n", [50, 64])
def test_resample_is_the_trigonometric_interpolant(n):
    x = np.random.default_rng(n).standard_normal(n)
    rate, new_rate = 2000.0, 22050.0
    got = TB.resample(x, rate, new_rate)
    m = math.ceil(n * new_rate / rate)
    assert len(got) == m
    spectrum = [sum(x[t] * np.exp(-2j * math.pi * k * t / n) for t in range(n)) for k in range(n // 2 + 1)]
    for j in (0, 1, 7, m // 2, m - 1):
        s = spectrum[0].real
        for k in range(1, (n + 1) // 2):
            s += 2 * (spectrum[k] * np.exp(2j * math.pi * k * j / m)).real
        if n % 2 == 0:
            s += spectrum[n // 2].real * math.cos(math.pi * n * j / m)
        assert math.isclose(got[j], s / n, rel_tol=1e-9, abs_tol=1e-9)


def test_resampled_tone_is_the_same_tone():
    x = np.cos(2 * math.pi * 50 * np.arange(2000) / 2000)
    want = np.cos(2 * math.pi * 50 * np.arange(16000) / 16000)
    assert np.allclose(TB.resample(x, 2000, 16000), want, atol=1e-9)


@pytest.fixture(scope="module")
def waves_dir(tmp_path_factory):
    """A small decoded-clip table, made up for the test, with odd rows."""
    folder = tmp_path_factory.mktemp("waves")
    rate = 4000
    rows = [
        ("tone.wav", rate, _tone([500], rate, 6000).astype(np.float32).tolist(), None),
        ("two_tones.wav", 2000, _tone([220, 700], 2000, 9000).astype(np.float32).tolist(), None),
        ("long.wav", rate, _tone([1000], rate, 50000, 0.9).astype(np.float32).tolist(), None),
        ("zeros.wav", rate, [0.0] * 4000, None),
        ("short.wav", 2000, [0.25, -0.25, 0.5], None),
        ("one.wav", 2000, [0.5], None),
        ("empty.wav", 2000, [], None),
        ("broken.wav", None, None, "Error: made-up decode failure"),
        ("no_rate.wav", 0, [0.1, 0.2, 0.3], None),
    ]
    table = pa.table(
        {
            "clip_id": [r[0] for r in rows],
            "sample_rate": pa.array([r[1] for r in rows], pa.int32()),
            "samples": pa.array([r[2] for r in rows], pa.list_(pa.float32())),
            "error": [r[3] for r in rows],
        }
    )
    pq.write_table(table, os.path.join(folder, "clip_waves.parquet"))
    return str(folder), {r[0]: (r[1], r[2]) for r in rows}


def _stats(values: np.ndarray) -> list[float]:
    return [values.mean(), values.std(), values.max(), values.min()]


def _check_rows(df, index, compute, clips):
    got = {}
    for r in df.collect():
        got.setdefault(r["clip_id"], {})[r[index]] = r
    assert set(got) == {k for k, (r, s) in clips.items() if s and r}
    for clip, by_row in got.items():
        rate, samples = clips[clip]
        want = compute(np.asarray(samples, dtype=np.float32).astype(np.float64), rate)
        assert sorted(by_row) == list(range(want.shape[0]))
        for i, r in by_row.items():
            assert r["n_frames"] == want.shape[1]
            assert np.allclose([r["mean"], r["std"], r["max"], r["min"]], _stats(want[i]), rtol=1e-9, atol=1e-9)


def test_mfcc_stats_job(spark, waves_dir):
    folder, clips = waves_dir
    _check_rows(features.mfcc_stats(spark, folder), "coefficient", lambda x, r: TB.mfcc(TB.power_spectra(frames_of(x)), r), clips)


def test_chroma_stats_job(spark, waves_dir):
    folder, clips = waves_dir
    df = features.chroma_stats(spark, folder)
    _check_rows(df, "pitch_index", lambda x, r: TB.chroma(TB.power_spectra(frames_of(x)), r), clips)
    tone = {r["pitch_class"]: r["mean"] for r in df.where("clip_id = 'tone.wav'").collect()}
    assert max(tone, key=tone.get) == "B"


def test_spectral_contrast_stats_job(spark, waves_dir):
    folder, clips = waves_dir

    def compute(x, rate):
        y = TB.resample(x, rate, 22050.0).astype(np.float32).astype(np.float64)
        return TB.spectral_contrast(np.sqrt(TB.power_spectra(frames_of(y))), 22050.0)

    df = features.spectral_contrast_stats(spark, folder)
    assert {r["sample_rate"] for r in df.collect()} == {22050}
    _check_rows(df, "band", compute, clips)


def test_resample_clips_job(spark, waves_dir):
    folder, clips = waves_dir
    rows = {r["clip_id"]: r for r in cleaning.resample_clips(spark, folder).collect()}
    assert "broken.wav" not in rows and rows["empty.wav"]["n_samples"] == 0
    assert rows.pop("no_rate.wav")["samples"] is None
    for clip, r in rows.items():
        rate, samples = clips[clip]
        want = TB.resample(np.asarray(samples, dtype=np.float32), rate, 16000)
        assert r["source_rate"] == rate and r["sample_rate"] == 16000
        assert r["n_samples"] == len(want) == math.ceil(len(samples) * 16000 / rate)
        assert np.allclose(r["samples"], want, atol=1e-6)
    head = {r["clip_id"]: r["n_samples"] for r in cleaning.resample_clips(spark, folder, seconds=3.0).collect()}
    assert head["long.wav"] == 48000 and head["tone.wav"] == 24000


def test_handcrafted_vector_layout(spark, waves_dir):
    folder, clips = waves_dir
    rows = {r["clip_id"]: r for r in features.handcrafted_feature_vectors(spark, folder).collect()}
    assert rows.pop("no_rate.wav")["features"] is None
    assert set(rows) == {k for k, (r, s) in clips.items() if s and r}
    names = features.HANDCRAFTED_NAMES
    assert len(names) == len(set(names)) == 196
    for clip, r in rows.items():
        rate, samples = clips[clip]
        v = np.asarray(r["features"], dtype=np.float64)
        assert len(v) == 196 and not v[155:].any() and v[names.index("tempo")] == 0.0
        x = np.asarray(samples, dtype=np.float32).astype(np.float64)[: int(3.0 * rate)]
        y = TB.resample(x, rate, 22050.0).astype(np.float32).astype(np.float64)
        assert r["n_samples"] == len(y)
        power = TB.power_spectra(frames_of(y))
        want = [y.mean(), y.std(), y.max(), y.min(), np.median(y)]
        want += _stats(np.sqrt(np.mean(frames_of(y) ** 2, axis=1)))
        for row in TB.mfcc(power, 22050.0):
            want += _stats(row)
        assert np.allclose(v[:61], np.asarray(want, dtype=np.float32), rtol=1e-5, atol=1e-5)
        chroma = TB.chroma(power, 22050.0)
        at = names.index("chroma0_mean")
        assert np.allclose(v[at : at + 48], np.asarray([s for row in chroma for s in _stats(row)], dtype=np.float32), atol=1e-6)
    assert rows["tone.wav"]["features"][names.index("peak_hz")] == pytest.approx(500.0, abs=22050 / 66150)
    assert rows["long.wav"]["n_samples"] == 66150


def test_feature_jobs_on_the_odd_tables(spark, odd_dir):
    waves = spark.read.parquet(os.path.join(odd_dir, "clip_waves.parquet"))
    nonempty = {r["clip_id"] for r in waves.where("size(samples) > 0").select("clip_id").collect()}
    assert {r["clip_id"] for r in features.handcrafted_feature_vectors(spark, odd_dir).collect()} == nonempty
    per_clip = features.mfcc_stats(spark, odd_dir).groupBy("clip_id").count().collect()
    assert {r["clip_id"] for r in per_clip} == nonempty and {r["count"] for r in per_clip} == {13}
    bands = features.spectral_contrast_stats(spark, odd_dir).groupBy("clip_id").count().collect()
    assert {r["clip_id"] for r in bands} == nonempty and {r["count"] for r in bands} == {7}
    resampled = cleaning.resample_clips(spark, odd_dir).collect()
    assert {r["clip_id"] for r in resampled if r["n_samples"] > 0} == nonempty


def _parts(column_function, *columns) -> list[int]:
    """Rows in each part that a function over clips hands back for one large batch."""
    return [len(part) for part in column_function.func(iter([tuple(map(pd.Series, columns))]))]


def test_converted_clips_are_handed_back_in_small_parts():
    clips = [np.ones(200, np.float32)] * 40
    assert _parts(TB.resampled, clips, [2000] * 40, [16000.0] * 40) == [16, 16, 8]


def test_descriptions_of_clips_are_handed_back_in_small_parts():
    clips = [np.sin(np.arange(300.0))] * 20
    assert _parts(TB.descriptor_udf(22050.0, 3.0), clips, [4000] * 20) == [16, 4]
