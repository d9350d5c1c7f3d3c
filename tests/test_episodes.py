"""Alert episodes of a packet stream against the same steps in batch, on packets and a model made up for the test."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clipworks.operators import detections as ops
from clipworks.operators.windows import cut_windows
from clipworks.sources.settings import LiveSettings
from clipworks.streaming import episodes
from clipworks.streaming.windows import read_packet_stream

START = dt.datetime(2026, 5, 4, 8, 0, 0)
LEVELS = {0: 0, 1: 2000, 2: 6000, 3: 12000}


class _Listener:
    """A made-up model: the loudness of a window's first sample names its sound."""

    def transform(self, windows):
        first = F.element_at("samples", 1) * 32768
        sound = F.when(first < 4000, "siren").when(first < 9000, "dog_bark").otherwise("murmur")
        return windows.withColumn("sound_class", sound).withColumn("confidence", F.when(first < 4000, 0.9).when(first < 9000, 0.7).otherwise(0.4) + F.pmod("window_no", F.lit(3)) * 0.01)


def _packet(device: str, seq: int, late_s: float = 0.1) -> tuple:
    """Sounds change every 150 packets; ``mic-b`` falls silent now and then."""
    kind = (seq // 150) % 4 if device == "mic-b" else 1 + (seq // 150) % 3
    ts = START + dt.timedelta(milliseconds=64 * seq)
    return device, seq, ts, ts + dt.timedelta(seconds=late_s), [LEVELS[kind]] * 1024


def _write(folder, number: int, rows: list[tuple]) -> None:
    kinds = [("device_id", pa.string()), ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")), ("pcm", pa.list_(pa.int16()))]
    table = pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds, zip(*rows))})
    pq.write_table(table, folder / f"street_packets-{number}.parquet")


def _parts() -> list[list[tuple]]:
    """Four deliveries: one packet is lost, one comes in a later delivery but in time, one twice, and ``mic-b`` stops early."""
    rows = [_packet("mic-a", s) for s in range(1400) if s not in (500, 700)] + [_packet("mic-b", s) for s in range(900)]
    parts = [[r for r in rows if 350 * k <= r[1] < 350 * (k + 1)] for k in range(4)]
    parts[2] += [_packet("mic-a", 690, 3.0)]
    parts[2] += [_packet("mic-a", 698, 5.0)]
    late = [r for r in parts[1] if r[0] == "mic-a" and r[1] == 695]
    parts[1] = [r for r in parts[1] if r not in late]
    parts[2] += late
    return parts


def test_episodes_of_the_stream_equal_the_batch_across_a_restart(spark, tmp_path):
    settings, model = LiveSettings(), _Listener()
    alerts = spark.createDataFrame([("siren", "made-up message")], "sound_class string, alert_message string")
    packets, out = tmp_path / "packets", str(tmp_path / "out")
    packets.mkdir()

    def run() -> None:
        episodes.run_alert_episodes(spark, read_packet_stream(spark, str(packets), "street_packets"), model, alerts, settings, out, lateness="4 seconds")

    parts = _parts()
    for number in (0, 1):
        _write(packets, number, parts[number])
    run()
    for number in (2, 3):
        _write(packets, number, parts[number])
    run()
    run()

    stored = spark.read.parquet(str(packets))
    decided = episodes.decide(cut_windows(stored, settings.layout), model, settings)
    smoothed = ops.smoothed(decided).join(decided, ["device_id", "window_no"])
    closed = stored.agg(F.max("ts")).first()[0] - dt.timedelta(seconds=4)
    want_decisions = {(r["device_id"], r["window_no"]): (r["smoothed_class"], round(r["smoothed_confidence"], 9), r["frame_size"]) for r in smoothed.collect() if r["window_start"] + dt.timedelta(seconds=3) <= closed}
    written = episodes.read_output(spark, out, "decisions", episodes.DECISIONS)
    rows = written.collect()
    got = {(r["device_id"], r["window_no"]): (r["smoothed_class"], round(r["smoothed_confidence"], 9), r["frame_size"]) for r in rows}
    assert len(rows) == len(got) and want_decisions.items() <= got.items() and len({k[0] for k in got}) == 2

    want = {tuple(r) for r in ops.episodes(smoothed).collect()}
    found = episodes.read_output(spark, out, "episodes", episodes.EPISODES).collect()
    assert {tuple(r)[:7] for r in found} <= want and len(found) == len({(r["device_id"], r["first_window"]) for r in found})
    assert {w for w in want if w[4] + dt.timedelta(seconds=3) <= closed} <= {tuple(r)[:7] for r in found}
    assert any(r["last_window"] > r["first_window"] + 3 for r in found) and {r["device_id"] for r in found} == {"mic-a", "mic-b"}
    assert all(r["alert_message"] == ("made-up message" if r["sound_class"] == "siren" and r["confidence"] >= 0.8 else None) for r in found)


def test_episodes_against_a_direct_scan(spark):
    # Made-up decisions with gaps, a change of class and a window of another device.
    rows = [("a", w, c, 0.6 + w / 100) for w, c in [(0, "siren"), (1, "siren"), (3, "siren"), (4, "horn"), (5, "horn"), (6, "siren")]] + [("b", 2, "siren", 0.9)]
    frame = spark.createDataFrame([(d, w, START + dt.timedelta(seconds=2 * w), c, p) for d, w, c, p in rows], "device_id string, window_no bigint, window_start timestamp, smoothed_class string, smoothed_confidence double")
    got = sorted((r["device_id"], r["first_window"], r["last_window"], r["sound_class"], round(r["confidence"], 9), (r["ended"] - r["started"]).total_seconds()) for r in ops.episodes(frame).collect())
    assert got == [("a", 0, 1, "siren", 0.61, 5.0), ("a", 3, 3, "siren", 0.63, 3.0), ("a", 4, 5, "horn", 0.65, 5.0), ("a", 6, 6, "siren", 0.66, 3.0), ("b", 2, 2, "siren", 0.9, 3.0)]
