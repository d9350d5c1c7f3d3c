"""Runs of consecutive positions and the live silence report, on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clipworks.operators.runs import run_starts
from clipworks.streaming import silence
from clipworks.streaming import windows as stream_windows


def _brute_starts(positions: list[int]) -> dict[int, int]:
    out, start = {}, None
    for p in sorted(positions):
        if start is None or p - 1 not in out:
            start = p
        out[p] = start
    return out


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_run_starts_match_a_direct_scan(spark, block):
    rng = random.Random(block)
    rows, want = [], {}
    for key in ("a", "b", "hot"):
        n = 400 if key == "hot" else 40
        positions = [p for p in range(n) if rng.random() < (0.9 if key == "hot" else 0.6)]
        rows += [(key, p) for p in positions]
        want.update({(key, p): s for p, s in _brute_starts(positions).items()})
    df = spark.createDataFrame(rows, "k string, pos bigint")
    got = {(r["k"], r["pos"]): r["run_start"] for r in run_starts(df, ["k"], "pos", block).collect()}
    assert got == want


def _pcm(level: int, rng: random.Random) -> list[int]:
    return [rng.randint(-level, level) for _ in range(1024)]


@pytest.fixture(scope="module")
def packets_dir(tmp_path_factory):
    """Made-up microphone packets: quiet and loud stretches, a lost packet, a repeat and a short packet."""
    rng = random.Random(7)
    start = dt.datetime(2026, 5, 4, 8, 0, 0)
    rows = []

    def add(device, seq, level, pcm=None, delay_ms=100):
        ts = start + dt.timedelta(milliseconds=64 * seq)
        rows.append((device, seq, ts, ts + dt.timedelta(milliseconds=delay_ms), pcm if pcm is not None else _pcm(level, rng)))

    for seq in range(24 * 40):
        loud = 24 * 14 <= seq < 24 * 16
        if seq == 24 * 30 + 5:
            continue
        add("mic-a", seq, 3000 if loud else 40)
    add("mic-a", 10, 40, delay_ms=2000)
    for seq in range(24 * 13 + 23):
        add("mic-b", seq, 40)
    for seq in range(24 * 12 + 23):
        add("mic-c", seq, 3000, [1] * 512 if seq == 5 else None)
    table = pa.table(
        {
            "device_id": [r[0] for r in rows],
            "seq": pa.array([r[1] for r in rows], pa.int64()),
            "ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "received_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "pcm": pa.array([r[4] for r in rows], pa.list_(pa.int16())),
        }
    )
    folder = str(tmp_path_factory.mktemp("packets"))
    pq.write_table(table, os.path.join(folder, "audio_packets.parquet"))
    return folder


def test_streaming_monitor_resumes_without_repeats(spark, packets_dir, tmp_path):
    out = str(tmp_path / "monitor")
    first = silence.silence_notice_stream(spark, packets_dir, out, lateness="1 second").count()
    again = silence.silence_notice_stream(spark, packets_dir, out, lateness="1 second").count()
    assert first == again > 0


def test_notices_do_not_depend_on_files_and_batches(spark, packets_dir, tmp_path):
    whole = {tuple(r) for r in silence.silence_notice_stream(spark, packets_dir, str(tmp_path / "whole"), lateness="1 second").collect()}
    table = pq.read_table(os.path.join(packets_dir, "audio_packets.parquet"))
    numbers = table["seq"].to_numpy()
    parts = tmp_path / "parts"
    parts.mkdir()
    for k in range(4):
        part = table.filter(pa.array((numbers >= 250 * k) & (numbers < 250 * (k + 1))))
        pq.write_table(part.take(pa.array(random.Random(k).sample(range(len(part)), len(part)))), parts / f"audio_packets-{k}.parquet")
        if k == 1:
            silence.silence_notice_stream(spark, str(parts), str(tmp_path / "dealt"), lateness="1 second")
    dealt = silence.silence_notice_stream(spark, str(parts), str(tmp_path / "dealt"), lateness="1 second").collect()
    assert whole and len(dealt) == len(whole) and {tuple(r) for r in dealt} == whole


def test_backlog_of_small_files_takes_few_batches_with_state_on_disk(spark, packets_dir, tmp_path):
    table = pq.read_table(os.path.join(packets_dir, "audio_packets.parquet"))
    backlog = tmp_path / "backlog" / "audio_packets.parquet"
    backlog.mkdir(parents=True)
    for k in range(5):
        pq.write_table(table.slice(k * table.num_rows // 5, (k + 1) * table.num_rows // 5 - k * table.num_rows // 5), backlog / f"part-{k}.parquet")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    out = tmp_path / "out"
    path = stream_windows.run_packet_windows(spark, str(tmp_path / "backlog"), str(out), lateness="10 seconds")
    assert spark.read.schema(stream_windows.WINDOWS).parquet(path).count() > 0
    progress = out / "_checkpoints" / "windows"
    assert len(list((progress / "offsets").glob("[0-9]*"))) == 2  # the packets, then the windows that they closed
    assert list((progress / "state").rglob("*.changelog"))
    assert spark.conf.get(provider) == before


def test_parts_of_the_stream_state_follow_the_cores(spark, packets_dir, tmp_path):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    try:
        stream_windows.run_packet_windows(spark, packets_dir, str(tmp_path / "stream"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(tmp_path / "stream/_checkpoints/windows/state/0") if name.isdigit()]
    assert 0 < len(parts) <= stream_windows.PARTS_PER_CORE * cores
