"""Smoothing of live detections over the last five decisions, against a window over each whole device."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipworks.operators.detections import latest, smoothed


def _device_wide(detections, last=5):
    w = Window.partitionBy("device_id").orderBy("window_start", "window_no").rowsBetween(-(last - 1), 0)
    rows = detections.select(
        "device_id", "window_no", F.collect_list(F.struct("window_start", "window_no", "sound_class", "confidence")).over(w).alias("f")
    ).collect()
    out = {}
    for r in rows:
        frame = r["f"]
        counts = {}
        for e in frame:
            counts[e["sound_class"]] = counts.get(e["sound_class"], 0) + 1
        best = max(frame, key=lambda e: (counts[e["sound_class"]], e["window_start"], e["window_no"]))
        out[(r["device_id"], r["window_no"])] = (best["sound_class"], sum(e["confidence"] for e in frame) / len(frame), len(frame))
    return out


@pytest.mark.parametrize("block", [1, 3, 7, 4096])
def test_blocked_smoothing_equals_the_device_wide_window(spark, block):
    rng = random.Random(block)
    t0 = dt.datetime(2026, 5, 4, 8, 0, 0)
    rows = []
    for device, n in (("hot", 300), ("quiet", 12), ("one", 1)):
        w = 0
        for _ in range(n):
            w += rng.choice([1, 1, 2, 5, 40])
            # Made-up decisions: a class among three and a confidence in [0.6, 1).
            rows.append((device, w, t0 + dt.timedelta(milliseconds=1536 * w), rng.choice(["siren", "dog_bark", "car_horn"]), 0.6 + 0.4 * rng.random()))
    df = spark.createDataFrame(rows, "device_id string, window_no bigint, window_start timestamp, sound_class string, confidence double")
    want = _device_wide(df)
    got = {(r["device_id"], r["window_no"]): (r["smoothed_class"], r["smoothed_confidence"], r["frame_size"]) for r in smoothed(df, block=block).collect()}
    assert got.keys() == want.keys()
    for k, (c, conf, n) in want.items():
        assert got[k][0] == c and got[k][2] == n and abs(got[k][1] - conf) < 1e-12


def test_latest_keeps_ten_per_device(spark):
    t0 = dt.datetime(2026, 5, 4, 8, 0, 0)
    rows = [("a", w, t0 + dt.timedelta(seconds=w)) for w in range(25)] + [("b", 1, t0)]
    df = spark.createDataFrame(rows, "device_id string, window_no bigint, window_start timestamp")
    got = {(r["device_id"], r["rank"]): r["window_no"] for r in latest(df).collect()}
    assert got == {**{("a", k): 25 - k for k in range(1, 11)}, ("b", 1): 1}
