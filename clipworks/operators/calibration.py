"""Calibrated confidences: how often a model is really right when it is as sure as that.

The calibration is the isotonic regression of the outcomes on the confidence: of all functions that never fall as the confidence rises, the one
closest to the outcomes.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcomes(predictions: DataFrame, truths: DataFrame) -> DataFrame:
    """``model, confidence, n, correct`` for every distinct confidence of the clips whose class is known."""
    right = F.coalesce(F.col("pred") == F.col("y_true"), F.lit(False))
    judged = predictions.where("confidence IS NOT NULL AND NOT isnan(confidence)").join(truths, "clip_id")
    return judged.groupBy("model", "confidence").agg(F.count(F.lit(1)).alias("n"), F.count_if(right).alias("correct"))


def fit_calibrations(counted: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """One calibration for each model of ``counted`` (see :func:`outcomes`).

    The fit sees one row for each distinct confidence, and pools neighbours within each task before they are brought together.
    """
    rows = counted.select("model", "confidence", (F.col("correct") / F.col("n")).alias("_share"), F.col("n").cast("double").alias("_weight"))
    regression = IsotonicRegression(featuresCol="confidence", labelCol="_share", weightCol="_weight", predictionCol="calibrated")
    names = [r["model"] for r in counted.select("model").distinct().orderBy("model").collect()]
    return {name: regression.fit(rows.where(F.col("model") == name)) for name in names}


def calibrate(rows: DataFrame, calibrations: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``rows`` (``model, confidence, ...``) with ``calibrated``; null for models without a calibration and rows without a confidence.

    Between two confidences that the fit has seen the value is interpolated, beyond them it stays.
    """
    known = F.col("confidence").isNotNull() & ~F.isnan("confidence")
    fitted = known & F.coalesce(F.col("model").isin(*calibrations), F.lit(False))
    out = rows.where(~fitted).withColumn("calibrated", F.lit(None).cast("double"))
    for name, model in calibrations.items():
        out = out.unionByName(model.transform(rows.where(fitted & (F.col("model") == name))))
    return out
