"""Decoding WAV bytes: every sample width, damaged files, and the job's tables.  All files here are made up for the test."""

from __future__ import annotations

import io
import struct
import wave

import numpy as np
import pytest

from clipworks.plans.decoding import decode_corpus
from clipworks.sources.riff import read_pcm


def wav(frames: bytes, width: int = 2, channels: int = 1, rate: int = 16000) -> bytes:
    held = io.BytesIO()
    with wave.open(held, "wb") as out:
        out.setnchannels(channels)
        out.setsampwidth(width)
        out.setframerate(rate)
        out.writeframes(frames)
    return held.getvalue()


def chunk(name: bytes, body: bytes, claimed: int | None = None) -> bytes:
    return name + struct.pack("<I", len(body) if claimed is None else claimed) + body + b"\0" * (len(body) % 2)


FORMAT = chunk(b"fmt ", struct.pack("<HHIIHH", 1, 1, 8000, 16000, 2, 16))


def riff(*chunks: bytes) -> bytes:
    return b"RIFF" + struct.pack("<I", 4 + sum(map(len, chunks))) + b"WAVE" + b"".join(chunks)


@pytest.mark.parametrize("width,frames,expected", [
    (1, bytes([0, 128, 255]), [-1, 0, 127 / 128]),
    (2, struct.pack("<3h", -32768, 0, 32767), [-1, 0, 32767 / 32768]),
    (3, b"\x00\x00\x80\xff\xff\xff\xff\xff\x7f", [-1, -1 / 2**23, 1 - 1 / 2**23]),
])
def test_every_width_and_channels(width, frames, expected):
    rate, samples = read_pcm(wav(frames, width))
    assert rate == 16000 and samples.dtype == np.float32 and np.array_equal(samples, np.array(expected, np.float32))
    stereo = b"".join(frames[at : at + width] * 2 for at in range(0, len(frames), width))
    assert np.array_equal(read_pcm(wav(stereo, width, 2))[1], samples)


def test_odd_chunks_and_cut_off_data():
    data = struct.pack("<4h", 1, 2, 3, 4)
    plain = read_pcm(riff(FORMAT, chunk(b"data", data)))[1]
    assert np.array_equal(read_pcm(riff(chunk(b"LIST", b"abc"), FORMAT, chunk(b"fact", b"1234"), chunk(b"data", data)))[1], plain)
    assert np.array_equal(read_pcm(riff(FORMAT, chunk(b"data", data, 10**6)))[1], plain)
    assert np.array_equal(read_pcm(riff(FORMAT, chunk(b"data", data + b"\1", 10**6))[:-1])[1], plain)
    assert len(read_pcm(riff(FORMAT, chunk(b"data", b"")))[1]) == 0


@pytest.mark.parametrize("content,reason", [
    (None, "no content"), (b"", "cut-off"), (b"RIFF\0\0\0", "cut-off"), (b"OggS" + bytes(40), "not a RIFF"),
    (riff(FORMAT), "no data"), (riff(chunk(b"data", b"12")), "no format"), (riff(FORMAT)[:20], "no format"),
    (riff(chunk(b"fmt ", struct.pack("<HHIIHH", 3, 1, 8000, 32000, 4, 32)), chunk(b"data", bytes(8))), "format 3"),
    (riff(chunk(b"fmt ", struct.pack("<HHIIHH", 1, 0, 8000, 0, 0, 16)), chunk(b"data", bytes(8))), "0 channels"),
])
def test_files_without_sound_tell_why(content, reason):
    with pytest.raises(ValueError, match=reason):
        read_pcm(content)


def test_decoding_job(spark, data_dir, out_dir):
    found = decode_corpus(spark, data_dir, out_dir)
    audio = spark.read.parquet(f"{data_dir}/clip_audio.parquet")
    rows = found.collect()
    assert found.columns == ["path", "clip_id", "sample_rate", "samples", "error"]
    assert {r["path"] for r in rows} <= {r["path"] for r in audio.select("path").collect()} and len(rows) > 10
    assert all((r["error"] is None) == (r["samples"] is not None) == (r["sample_rate"] is not None) for r in rows)
    assert spark.read.parquet(f"{out_dir}/clip_waves.parquet").columns == found.columns[1:]
    assert spark.read.parquet(f"{out_dir}/failed_files").count() == sum(r["error"] is not None for r in rows)
