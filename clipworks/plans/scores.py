"""Jobs over stored model scores: predictions, rankings, evaluation tables, ensemble and alerts.

Truth is the clip's target class in the metadata (smallest when a name carries several).
``*_SQL`` constants state each result in plain SQL for the DuckDB checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import corpus as corpus_ops
from clipworks.operators import scoring as ops
from clipworks.plans.corpus import _TARGET_ROWS
from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage
from clipworks.sources.sinks import EmptyResultError, write_table, write_text


class ScoreInputs:
    """Current predictions, truth and model pairs of one data folder.

    ``scores`` and ``truths`` (``clip_id, y_true``) replace the folder's stored scores and its metadata's classes.
    """

    def __init__(self, spark: SparkSession, data_dir: str, scores: DataFrame | None = None, truths: DataFrame | None = None):
        c = Corpus(spark, data_dir)
        self.corpus = c
        self.scores = c.clip_scores if scores is None else scores
        self.preds = ops.predictions(self.scores, c.target_classes)
        self.truths = ops.truth(corpus_ops.target_rows(c.clip_meta, c.target_classes)) if truths is None else truths

    def pairs(self) -> DataFrame:
        return ops.paired_predictions(self.preds)

    def accuracy(self) -> DataFrame:
        return ops.model_accuracy(self.preds, self.truths)

    def confusion(self) -> DataFrame:
        return ops.confusion_matrix(self.preds, self.truths, self.corpus.target_classes)


# Current usable predictions, label order = class names ascending.
_PREDS = """
WITH cur AS (SELECT clip_id, model, arg_max(probs, (scored_at, score_id)) AS probs
             FROM clip_scores GROUP BY clip_id, model),
lab AS (SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS label_index FROM target_classes),
pr AS (SELECT clip_id, model, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred_index,
              list_max(probs) AS confidence
       FROM cur WHERE probs IS NOT NULL AND len(probs) = 9),
preds AS (SELECT pr.clip_id, pr.model, pr.pred_index, lab.class AS pred, pr.confidence
          FROM pr LEFT JOIN lab ON lab.label_index = pr.pred_index)
"""

_TRUTH = f""",
tru AS (SELECT slice_file_name AS clip_id, min(class) AS y_true FROM ({_TARGET_ROWS}) GROUP BY slice_file_name),
pairs AS (SELECT r.clip_id, r.pred AS rf_pred, r.confidence AS rf_conf, n.pred AS nn_pred, n.confidence AS nn_conf
          FROM preds r JOIN preds n ON r.clip_id = n.clip_id AND r.model = 'forest' AND n.model = 'network')
"""


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and confidence from each clip's current probability vector, per model."""
    return ScoreInputs(spark, data_dir).preds


ARGMAX_CLASS_SQL = f"""{_PREDS}
SELECT clip_id, model, pred_index, pred, confidence FROM preds
"""


def class_ranking_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most probable classes per clip and model."""
    c = Corpus(spark, data_dir)
    return ops.ranking(c.clip_scores, c.target_classes, k)


CLASS_RANKING_TOPK_SQL = """
WITH cur AS (SELECT clip_id, model, arg_max(probs, (scored_at, score_id)) AS probs
             FROM clip_scores GROUP BY clip_id, model),
lab AS (SELECT class, CAST(row_number() OVER (ORDER BY class) AS INTEGER) AS pos FROM target_classes),
ex AS (SELECT clip_id, model, lab.class, probs[lab.pos] AS probability
       FROM cur, lab WHERE probs IS NOT NULL AND len(probs) = 9),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY clip_id, model ORDER BY probability DESC, class) AS INTEGER) AS rank FROM ex)
SELECT clip_id, model, rank, class, probability FROM rk WHERE rank <= 3
"""


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, mean confidence, failures and success flag of each stored model."""
    return ScoreInputs(spark, data_dir).accuracy()


_ACCURACY = f"""{_PREDS}{_TRUTH},
acc AS (SELECT p.model, count(*) AS n, count(*) FILTER (WHERE p.pred = t.y_true) AS correct,
               CAST(count(*) FILTER (WHERE p.pred = t.y_true) AS DOUBLE) / count(*) AS accuracy,
               avg(p.confidence) AS mean_confidence,
               (SELECT count(*) FROM tru) - count(*) AS failed
        FROM preds p JOIN tru t ON t.clip_id = p.clip_id GROUP BY p.model)
"""

MODEL_ACCURACY_SQL = f"""{_ACCURACY}
SELECT model, n, correct, accuracy, mean_confidence, failed, accuracy > 0.85 AS success FROM acc
"""


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true class: clips scored by both models, each model's accuracy and the better model."""
    s = ScoreInputs(spark, data_dir)
    return ops.per_class_accuracy(s.pairs(), s.truths)


PER_CLASS_ACCURACY_SQL = f"""{_PREDS}{_TRUTH}
SELECT y_true, count(*) AS n, avg(CASE WHEN rf_pred = y_true THEN 1.0 ELSE 0.0 END) AS rf_acc,
       avg(CASE WHEN nn_pred = y_true THEN 1.0 ELSE 0.0 END) AS nn_acc,
       CASE WHEN avg(CASE WHEN rf_pred = y_true THEN 1.0 ELSE 0.0 END) > avg(CASE WHEN nn_pred = y_true THEN 1.0 ELSE 0.0 END) THEN 'RF'
            WHEN avg(CASE WHEN rf_pred = y_true THEN 1.0 ELSE 0.0 END) < avg(CASE WHEN nn_pred = y_true THEN 1.0 ELSE 0.0 END) THEN 'NN'
            ELSE 'Tie' END AS best
FROM pairs JOIN tru USING (clip_id) GROUP BY y_true ORDER BY y_true
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per model, truth and prediction over all pairs of target classes."""
    return ScoreInputs(spark, data_dir).confusion()


_CONFUSION = f"""{_PREDS}{_TRUTH},
cm AS (SELECT m.model, a.class AS y_true, b.class AS y_pred,
              (SELECT count(*) FROM preds p JOIN tru t USING (clip_id)
               WHERE p.model = m.model AND t.y_true = a.class AND p.pred = b.class) AS n
       FROM (VALUES ('forest'), ('network')) m(model), target_classes a, target_classes b)
"""

CONFUSION_MATRIX_SQL = f"""{_CONFUSION}
SELECT model, y_true, y_pred, n FROM cm
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with accuracy, macro and weighted rows."""
    return ops.classification_report(ScoreInputs(spark, data_dir).confusion())


CLASSIFICATION_REPORT_SQL = f"""{_CONFUSION},
per AS (SELECT model, y_true AS label,
               sum(n) FILTER (WHERE y_true = y_pred) AS tp, sum(n) AS support
        FROM cm GROUP BY model, y_true),
pc AS (SELECT model, y_pred AS label, sum(n) AS predicted FROM cm GROUP BY model, y_pred),
m AS (SELECT per.model, per.label, per.support, per.tp,
             CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / support END AS recall
      FROM per JOIN pc USING (model, label)),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT model, sum(tp) AS correct, sum(support) AS total FROM f GROUP BY model)
SELECT model, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, 'accuracy', CASE WHEN total = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / total END,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / total END,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / total END, CAST(total AS BIGINT) FROM tot
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT)
FROM f GROUP BY model
"""


def model_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the higher overall accuracy and the margin in percentage points."""
    return ops.model_recommendation(ScoreInputs(spark, data_dir).accuracy())


MODEL_RECOMMENDATION_SQL = f"""{_ACCURACY},
r AS (SELECT max(accuracy) FILTER (WHERE model = 'forest') AS rf, max(accuracy) FILTER (WHERE model = 'network') AS nn FROM acc)
SELECT rf AS rf_accuracy, nn AS nn_accuracy,
       CASE WHEN rf IS NULL AND nn IS NULL THEN NULL WHEN nn IS NULL OR rf > nn THEN 'forest'
            WHEN rf IS NULL OR nn > rf THEN 'network' ELSE 'either' END AS recommended,
       abs(rf - nn) * 100.0 AS margin_pp, greatest(rf, nn) AS best_accuracy
FROM r
"""


def ensemble_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined decision of the two models for every clip scored by both."""
    return ops.ensemble(ScoreInputs(spark, data_dir).pairs())


_ENSEMBLE = f"""{_PREDS}{_TRUTH},
ens AS (SELECT clip_id, rf_pred, rf_conf, nn_pred, nn_conf,
               CASE WHEN rf_pred = nn_pred THEN rf_pred WHEN rf_conf > nn_conf THEN rf_pred ELSE nn_pred END AS sound_class,
               CASE WHEN rf_pred = nn_pred THEN (rf_conf + nn_conf) / 2.0 WHEN rf_conf > nn_conf THEN rf_conf ELSE nn_conf END AS confidence,
               CASE WHEN rf_pred = nn_pred THEN 'both' WHEN rf_conf > nn_conf THEN 'forest' ELSE 'network' END AS agreement
        FROM pairs)
"""

ENSEMBLE_DECISION_SQL = f"""{_ENSEMBLE}
SELECT * FROM ens
"""


def detections(spark: SparkSession, data_dir: str, gate: float = 0.6) -> DataFrame:
    """Ensemble decisions confident enough to report."""
    return ops.detections(ensemble_decision(spark, data_dir), gate).select(
        "clip_id", "sound_class", "confidence", "agreement"
    )


DETECTIONS_SQL = f"""{_ENSEMBLE}
SELECT clip_id, sound_class, confidence, agreement FROM ens WHERE sound_class IS NOT NULL AND confidence >= 0.6
"""


def alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert grade and display data of every detection."""
    dets = detections(spark, data_dir).drop("agreement")
    graded = ops.alert_levels(dets, Corpus(spark, data_dir).sound_alerts)
    return graded.select(
        "clip_id", "sound_class", "confidence", "alert_level", "immediate", "label", "priority", "confidence_text"
    )


ALERT_LEVELS_SQL = f"""{_ENSEMBLE},
d AS (SELECT clip_id, sound_class, confidence FROM ens WHERE sound_class IS NOT NULL AND confidence >= 0.6),
g AS (SELECT d.*, COALESCE(a.is_safety, false) AS safe, a.label, a.priority FROM d LEFT JOIN sound_alerts a USING (sound_class))
SELECT clip_id, sound_class, confidence,
       CASE WHEN confidence >= 0.8 AND safe THEN 'safety' WHEN confidence >= 0.8 THEN 'high' ELSE 'low' END AS alert_level,
       confidence >= 0.8 AND safe AS immediate,
       COALESCE(label, 'other') AS label, COALESCE(priority, 'low') AS priority,
       printf('%.1f%%', 100 * confidence) AS confidence_text
FROM g
"""


def alert_threshold_tradeoff(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """For each alertable sound and confidence threshold: alarms, false alarms and missed sounds, to choose the thresholds by."""
    s = ScoreInputs(spark, data_dir)
    return ops.threshold_tradeoff(ops.ensemble(s.pairs()), s.truths, s.corpus.sound_alerts, thresholds)


ALERT_THRESHOLD_TRADEOFF_SQL = f"""{_ENSEMBLE},
judged AS (SELECT ens.*, tru.y_true FROM ens JOIN tru USING (clip_id)),
counted AS (
    SELECT a.sound_class, t.threshold, a.is_safety,
           count(*) FILTER (WHERE j.sound_class = a.sound_class AND j.confidence >= t.threshold) AS alerts,
           count(*) FILTER (WHERE j.sound_class = a.sound_class AND j.confidence >= t.threshold AND j.y_true = a.sound_class) AS correct,
           count(*) FILTER (WHERE j.y_true = a.sound_class) AS sounds
    FROM sound_alerts a CROSS JOIN (SELECT CAST(unnest([0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS threshold) t LEFT JOIN judged j ON true
    GROUP BY ALL)
SELECT sound_class, threshold, is_safety, alerts, correct, alerts - correct AS false_alerts, sounds - correct AS missed,
       CASE WHEN alerts > 0 THEN correct / alerts ELSE 0 END AS precision, CASE WHEN sounds > 0 THEN correct / sounds ELSE 0 END AS recall
FROM counted
"""


def model_agreement_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true class: how often the two models agree and how often both are right."""
    s = ScoreInputs(spark, data_dir)
    return ops.agreement_by_class(s.pairs(), s.truths)


MODEL_AGREEMENT_BY_CLASS_SQL = f"""{_PREDS}{_TRUTH}
SELECT y_true, count(*) AS n, count(*) FILTER (WHERE rf_pred = nn_pred) AS agree,
       100.0 * count(*) FILTER (WHERE rf_pred = nn_pred) / count(*) AS agree_pct,
       count(*) FILTER (WHERE rf_pred = y_true AND nn_pred = y_true) AS both_right
FROM pairs JOIN tru USING (clip_id) GROUP BY y_true
"""


def evaluate(s: ScoreInputs, output_dir: str | None = None) -> DataFrame:
    """Per-model accuracy of a set of scores, with the full report written beside it.

    With ``output_dir`` it writes (as new tables) the per-class table, the
    classification report, the confusion matrix, the recommendation, the failures list and a
    plain-text view, and fails before writing when no clip has both truth and a score.
    """
    accuracy = cut_lineage(s.accuracy())
    if accuracy.where(F.col("n") > 0).isEmpty():
        raise EmptyResultError("evaluation: no clip has both truth and a score")
    if output_dir is None:
        return accuracy
    base = output_dir.rstrip("/")
    write_table(accuracy, f"{base}/model_accuracy")
    confusion = s.confusion()
    write_table(ops.per_class_accuracy(s.pairs(), s.truths), f"{base}/per_class_accuracy")
    write_table(confusion, f"{base}/confusion_matrix")
    write_table(ops.classification_report(confusion), f"{base}/classification_report")
    write_table(ops.model_recommendation(accuracy), f"{base}/model_recommendation")
    write_table(ops.score_failures(s.scores, s.truths), f"{base}/failures")
    write_text(ops.report_lines(accuracy), f"{base}/report_text")
    return accuracy


def evaluate_stored_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluation job of the stored scores: see :func:`evaluate`."""
    return evaluate(ScoreInputs(spark, data_dir), output_dir)


EVALUATE_STORED_SCORES_SQL = MODEL_ACCURACY_SQL
