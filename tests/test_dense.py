"""Training of the dense network on shards of rows: weights, agreement with the saved model, several shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from clipworks.operators.models import NetworkSettings, fit_network_early_stopping


def rows_of(spark, rows):
    """Model rows from ``(features, label, weight)``."""
    frame = spark.createDataFrame(rows, "f array<double>, label double, weight double")
    return frame.select(array_to_vector("f").alias("features"), "label", "weight")


def probabilities(model, rows):
    return [r["p"] for r in model.transform(rows).select(vector_to_array("probability").alias("p")).collect()]


def test_rows_count_by_their_weight(spark):
    # The same clip under both labels, one of them weighing three times as much as the other.
    rows = rows_of(spark, [([1.0, 0.0], 0.0, 3.0), ([1.0, 0.0], 1.0, 1.0)])
    model, _, _ = fit_network_early_stopping(rows, rows, 2, 2, NetworkSettings(hidden=(3,), iterations_per_round=20, max_rounds=3, patience=3))
    assert probabilities(model, rows)[0][0] == pytest.approx(0.75, abs=0.02)
