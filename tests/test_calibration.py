"""Calibrated confidences against pooling by hand, and the tables written beside them."""

from __future__ import annotations

import random

from clipworks.operators import calibration as ops
from clipworks.plans.calibration import confidence_calibration


def _pooled(rows: list[tuple[float, int, int]]) -> dict[float, float]:
    blocks: list[list] = []
    for confidence, n, correct in sorted(rows):
        blocks.append([n, correct, [confidence]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n_last, correct_last, held = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n_last, blocks[-1][1] + correct_last, blocks[-1][2] + held]
    return {c: correct / n for n, correct, held in blocks for c in held}


def test_calibration_pools_neighbours_that_fall(spark):
    rng = random.Random(3)
    # Made-up predictions: the forest is as good as it says, the network overrates itself; many clips share a confidence.
    rows, truths = [], []
    for k in range(600):
        for model, real in (("forest", 1.0), ("network", 0.6)):
            confidence = round(rng.random(), 2) if k % 3 else rng.random()
            rows.append((f"clip-{k}", model, "siren" if rng.random() < real * confidence else "horn", confidence))
        truths.append((f"clip-{k}", "siren"))
    rows += [("clip-1", "odd", "siren", None), ("clip-2", "odd", "siren", float("nan")), ("unknown", "forest", "siren", 0.5)]
    predictions = spark.createDataFrame(rows, "clip_id string, model string, pred string, confidence double")
    counted = ops.outcomes(predictions, spark.createDataFrame(truths, "clip_id string, y_true string")).repartition(5).cache()
    found = ops.fit_calibrations(counted)
    got = ops.calibrate(counted, found).collect()
    assert {r["model"] for r in got} == {"forest", "network"} and len(got) == counted.count()
    for name in ("forest", "network"):
        own = [r for r in got if r["model"] == name]
        want = _pooled([(r["confidence"], r["n"], r["correct"]) for r in own])
        assert all(abs(r["calibrated"] - want[r["confidence"]]) < 1e-12 for r in own)
        assert sum(r["n"] for r in own) == 600 and abs(sum(r["n"] * r["calibrated"] for r in own) - sum(r["correct"] for r in own)) < 1e-9
    every = ops.calibrate(predictions, found)
    assert every.count() == len(rows) and every.where("calibrated IS NULL").count() == 2


def test_calibration_without_scores(spark):
    counted = spark.createDataFrame([], "model string, confidence double, n bigint, correct bigint")
    assert ops.calibrate(counted, ops.fit_calibrations(counted)).collect() == []
