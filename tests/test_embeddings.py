"""Pooled clip vectors: how often frames move between tasks, and clips that are pooled apart for their length."""

from __future__ import annotations

import pytest
from clipworks.plans import embeddings as plans

SCHEMA = "clip_id string, frame_no int, embedding array<float>"


def _frames(spark, clips: dict[str | None, list[list[float] | None]]):
    """The frames of each clip; every clip's first frame is stored three times."""
    rows = [(clip, no, frame) for clip, frames in clips.items() for no, frame in enumerate(frames) for _ in range(1 if no else 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _exchanges(df) -> list[str]:
    """What stands right below each shuffle of the plan that was run."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    return [below for line, below in zip(final, final[1:]) if "Exchange hashpartitioning" in line]


def test_scaling_pools_frames_without_moving_partial_means(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(plans, "cut_lineage", lambda df: stored.append(df) or df.localCheckpoint())
    assert plans.feature_scaling(spark, small_dir).count() > 0
    below = _exchanges(stored[0])
    assert len(below) == 2 and not any("aggregate_metrics" in x for x in below), below
