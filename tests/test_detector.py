"""The live detector in batch form, on windows and models made up by the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from clipworks.operators.models import ForestSettings, NetworkSettings, fit_forest, fit_network_early_stopping, model_frame
from clipworks.streaming.detector import detect, pooled


def _loader():
    """A made-up network built in a function so it travels to the workers by value: two frames of [mean |x|, max |x|] twice."""

    def network(x: np.ndarray) -> np.ndarray:
        return np.array([[np.abs(p).mean(), np.abs(p).max()] * 2 for p in np.array_split(x, 2)])

    return network


def _fitted(spark):
    # Made-up training vectors: class "hum" is quiet, class "siren" is loud.
    rows = []
    for i in range(40):
        level = 0.05 + 0.002 * i
        rows.append((f"h{i}", "train", "hum", [level, level * 2, level, level * 2], 0))
        rows.append((f"s{i}", "train", "siren", [0.6 + 0.005 * i, 0.9, 0.6, 0.9], 1))
    matrix = spark.createDataFrame(rows, "clip_id string, split string, class string, vector array<double>, label_index int")
    weights = spark.createDataFrame([("hum", 1.0), ("siren", 1.0)], "class string, weight double")
    frame = model_frame(matrix, 2, weights)
    forest = fit_forest(frame, ForestSettings(num_trees=5, max_depth=3))
    network, _, _ = fit_network_early_stopping(frame, frame, 4, 2, NetworkSettings(hidden=(4,), max_rounds=3, patience=2))
    labels = spark.createDataFrame([("hum", 0), ("siren", 1)], "class string, label_index int")
    return forest, network, labels


def test_detections_follow_the_ensemble_gate_and_alerts(spark):
    forest, network, labels = _fitted(spark)
    alerts = spark.createDataFrame(
        [("siren", "EMERGENCY SIREN", "high", "made-up message", True)],
        "sound_class string, label string, priority string, alert_message string, is_safety boolean",
    )
    t0 = dt.datetime(2026, 5, 4, 8, 0, 0)
    rng = np.random.default_rng(0)
    windows = spark.createDataFrame(
        [
            ("mic", 0, t0, t0, (0.8 * np.sign(rng.standard_normal(48000))).tolist()),
            ("mic", 1, t0, t0, (0.1 * np.sign(rng.standard_normal(48000))).tolist()),
            ("mic", 2, t0, t0, (0.001 * np.sign(rng.standard_normal(48000))).tolist()),
        ],
        "device_id string, window_no bigint, window_start timestamp, window_end timestamp, samples array<float>",
    )
    all_rows = {r["window_no"]: r for r in detect(windows, _loader(), 4, forest, network, labels, alerts, gate=0.0).collect()}
    gated = {r["window_no"] for r in detect(windows, _loader(), 4, forest, network, labels, alerts, gate=0.0, min_energy=0.005).collect()}
    assert set(all_rows) == {0, 1, 2} and gated == {0, 1}
    assert all_rows[0]["sound_class"] == "siren"

    for r in all_rows.values():
        assert r["clock"] == r["window_end"].strftime("%H:%M:%S")
        assert r["agreement"] in ("both", "forest", "network")
        high = r["confidence"] >= 0.8
        assert r["immediate"] == (high and r["sound_class"] == "siren")
        assert r["alert_level"] == ("safety" if r["immediate"] else "high" if high else "low")
    strict = {r["window_no"] for r in detect(windows, _loader(), 4, forest, network, labels, alerts).collect()}
    assert strict == {w for w, r in all_rows.items() if r["confidence"] >= 0.6}


def test_pooled_vector_is_the_frame_mean(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 6.0]],)], "f array<array<float>>")
    assert df.select(pooled("f", 2).alias("v")).first()["v"] == [2.0, 4.0]
    assert df.select(F.size(pooled("f", 2))).first()[0] == 2
