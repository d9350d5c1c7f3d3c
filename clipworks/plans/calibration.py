"""Job that turns the stored models' confidences into hit rates, and decides between the models by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import calibration as ops
from clipworks.operators import scoring
from clipworks.plans.scores import _PREDS, _TRUTH, ScoreInputs
from clipworks.session import cut_lineage
from clipworks.sources.versions import replace_table


def confidence_calibration(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Calibrated confidence of each model at every confidence that occurs among clips of known class, with the counts behind it.

    With ``output_dir`` it also writes ``calibrated_scores`` (every scored clip, of known class or not) and ``decisions`` (the ensemble's choice
    between the models by calibrated confidence), in place of those of an earlier run.
    """
    s = ScoreInputs(spark, data_dir)
    counted = cut_lineage(ops.outcomes(s.preds, s.truths))
    calibrations = ops.fit_calibrations(counted)
    if output_dir is not None:
        base = output_dir.rstrip("/")
        scored = replace_table(ops.calibrate(s.preds, calibrations), f"{base}/calibrated_scores")
        fair = scored.where("calibrated IS NOT NULL").select("clip_id", "model", "pred", scored["calibrated"].alias("confidence"))
        replace_table(scoring.ensemble(scoring.paired_predictions(fair)), f"{base}/decisions")
    return ops.calibrate(counted, calibrations).select("model", "confidence", "n", "correct", "calibrated")


# The isotonic fit in closed form: at each confidence the largest, over all earlier starts, of the smallest mean outcome from that start to any later end.
CONFIDENCE_CALIBRATION_SQL = f"""{_PREDS}{_TRUTH},
counted AS (
    SELECT model, confidence, count(*) AS n, count(*) FILTER (WHERE pred = y_true) AS correct
    FROM preds JOIN tru USING (clip_id) WHERE confidence IS NOT NULL AND NOT isnan(confidence) GROUP BY model, confidence),
spans AS (
    SELECT a.model, a.confidence AS first, b.confidence AS last,
           sum(b.correct) OVER upto / sum(b.n) OVER upto AS mean
    FROM counted a JOIN counted b ON a.model = b.model AND a.confidence <= b.confidence
    WINDOW upto AS (PARTITION BY a.model, a.confidence ORDER BY b.confidence)),
least AS (SELECT model, last AS confidence, min(mean) OVER (PARTITION BY model, first ORDER BY last DESC) AS mean FROM spans)
SELECT model, confidence, n, CAST(correct AS BIGINT) AS correct, max(mean) AS calibrated
FROM counted JOIN least USING (model, confidence) GROUP BY model, confidence, n, correct
"""
