"""Decoding a folder of WAV files made up by the test, and reading a settings file."""

from __future__ import annotations

import json
import wave

import numpy as np
import pytest

from clipworks.operators import quality
from clipworks.sources import audio


def _write(path, frames: np.ndarray, width: int, rate: int, channels: int = 1) -> None:
    with wave.open(str(path), "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(frames.tobytes())


@pytest.fixture(scope="module")
def wav_dir(tmp_path_factory):
    """Made-up clips in several integer-PCM layouts and one float layout, an empty one, a broken one and a stray text file."""
    folder = tmp_path_factory.mktemp("wavs")
    rng = np.random.default_rng(3)
    mono = rng.integers(-32768, 32767, 3000, dtype=np.int16)
    stereo = rng.integers(-32768, 32767, (2000, 2), dtype=np.int16)
    bytes8 = rng.integers(0, 255, 1500, dtype=np.uint8)
    s24 = rng.integers(-(1 << 23), (1 << 23) - 1, 1200)
    s32 = rng.integers(-(1 << 31), (1 << 31) - 1, 900, dtype=np.int64)
    (folder / "fold1").mkdir()
    _write(folder / "fold1" / "mono.wav", mono.astype("<i2"), 2, 4000)
    _write(folder / "stereo.wav", stereo.astype("<i2"), 2, 2000, channels=2)
    _write(folder / "u8.wav", bytes8, 1, 8000)
    packed = np.stack([(s24 & 0xFF), (s24 >> 8) & 0xFF, (s24 >> 16) & 0xFF], axis=1).astype(np.uint8)
    _write(folder / "s24.wav", packed, 3, 16000)
    _write(folder / "s32.wav", s32.astype("<i4"), 4, 8000)
    _write(folder / "empty.wav", np.zeros(0, dtype="<i2"), 2, 4000)
    floats = rng.uniform(-1, 1, (700, 2)).astype("<f4")
    fmt = (3).to_bytes(2, "little") + (2).to_bytes(2, "little") + (8000).to_bytes(4, "little") + (64000).to_bytes(4, "little")
    fmt += (8).to_bytes(2, "little") + (32).to_bytes(2, "little")
    body = b"WAVE" + b"fmt " + len(fmt).to_bytes(4, "little") + fmt + b"data" + floats.nbytes.to_bytes(4, "little") + floats.tobytes()
    (folder / "float32.wav").write_bytes(b"RIFF" + len(body).to_bytes(4, "little") + body)
    (folder / "broken.wav").write_bytes(b"RIFF\x00\x00made-up bytes, not audio")
    (folder / "notes.txt").write_text("made-up stray file")
    want = {
        "mono.wav": (4000, mono / 32768.0),
        "stereo.wav": (2000, (stereo[:, 0] / 32768.0 + stereo[:, 1] / 32768.0) / 2),
        "u8.wav": (8000, (bytes8.astype(float) - 128) / 128.0),
        "s24.wav": (16000, s24 / float(1 << 23)),
        "s32.wav": (8000, s32 / float(1 << 31)),
        "empty.wav": (4000, np.zeros(0)),
        "float32.wav": (8000, floats.astype(np.float64).mean(axis=1)),
    }
    return str(folder), want


def test_decoded_samples_round_trip(spark, wav_dir):
    folder, want = wav_dir
    rows = {r["clip_id"]: r for r in audio.decode_clips(spark, folder).collect()}
    assert set(rows) == set(want) | {"broken.wav"}
    for name, (rate, samples) in want.items():
        r = rows[name]
        assert r["error"] is None and r["sample_rate"] == rate
        assert len(r["samples"]) == len(samples)
        assert np.allclose(r["samples"], samples, atol=1e-6)
    assert rows["broken.wav"]["samples"] is None and rows["broken.wav"]["error"].startswith("Error: ")
    assert rows["mono.wav"]["path"].endswith("fold1/mono.wav")


def test_decode_probe_reads_the_head(spark, wav_dir):
    folder, want = wav_dir
    rows = {r["clip_id"]: r for r in audio.decode_clips(spark, folder, max_seconds=0.5).collect()}
    assert len(rows["mono.wav"]["samples"]) == 2000
    assert np.allclose(rows["mono.wav"]["samples"], want["mono.wav"][1][:2000], atol=1e-6)
    assert len(rows["u8.wav"]["samples"]) == 1500


def test_decoded_table_feeds_the_clip_checks(spark, wav_dir):
    folder, _ = wav_dir
    decoded = audio.decode_clips(spark, folder).drop("path")
    status = {r["clip_id"]: (r["_decode_error"], r["_empty"]) for r in quality.wave_status(decoded).collect()}
    assert status["empty.wav"] == (False, True) and status["broken.wav"][0] and status["mono.wav"] == (False, False)


def test_live_settings(spark, tmp_path):
    # Made-up settings in the shape of the live detector's file.
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"live": {"detection_settings": {"confidence_threshold": 0.6, "silence_report_interval": 10}}}))
    row = audio.read_live_settings(spark, str(path)).first()
    assert row["detection_settings"]["confidence_threshold"] == 0.6
    assert row["detection_settings"]["silence_report_interval"] == 10
