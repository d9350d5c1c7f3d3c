"""Stored model scores: current score per clip and model, arg-max prediction, rankings,
evaluation tables and the two-model ensemble.

Probability vectors are indexed by the label order (target class names ascending).  All
evaluation tables derive from one small confusion table, so evaluating a split costs one
shuffle of (model, truth, prediction) counts however many clips were scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions.columns import pct, percent_text
from clipworks.operators.corpus import label_encoding

MODELS = ("forest", "network")


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score of every ``(clip_id, model)`` (ties by the larger ``score_id``).

    ``max_by`` merges map-side, so a clip scored many times costs one partial row per task.
    """
    return scores.groupBy("clip_id", "model").agg(
        F.max_by(F.struct("score_id", "probs"), F.struct("scored_at", "score_id")).alias("cur")
    ).select("clip_id", "model", F.col("cur.score_id").alias("score_id"), F.col("cur.probs").alias("probs"))


def argmax(probs: str = "probs"):
    """(0-based index of the first largest probability, that probability)."""
    top = F.array_max(probs)
    return (F.array_position(probs, top) - 1).cast("int"), top.cast("double")


def predictions(scores: DataFrame, targets: DataFrame, width: int = 9) -> DataFrame:
    """Predicted class and confidence of every ``(clip_id, model)`` whose current vector is usable.

    Usable: non-null with ``width`` probabilities (one per target class).  Others are failures
    (see :func:`score_failures`).  The label of the arg-max index comes from a join with the
    (tiny) label table.
    """
    labels = label_encoding(targets)
    idx, conf = argmax("probs")
    usable = current_scores(scores).where(F.col("probs").isNotNull() & (F.size("probs") == width))
    pred = usable.select("clip_id", "model", idx.alias("pred_index"), conf.alias("confidence"))
    return pred.join(labels, pred["pred_index"] == labels["label_index"], "left").select(
        "clip_id", "model", "pred_index", F.col("class").alias("pred"), "confidence"
    )


def ranking(scores: DataFrame, targets: DataFrame, k: int = 3) -> DataFrame:
    """Classes ranked by probability (ties by class name) per clip and model, top ``k``."""
    labels = label_encoding(targets)
    cur = current_scores(scores).where(F.col("probs").isNotNull() & (F.size("probs") == 9))
    exploded = cur.select("clip_id", "model", F.posexplode("probs").alias("pos", "probability"))
    named = exploded.join(labels, exploded["pos"] == labels["label_index"], "inner")
    w = Window.partitionBy("clip_id", "model").orderBy(F.desc("probability"), F.asc("class"))
    return (
        named.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("clip_id", "model", "rank", "class", "probability")
    )


def truth(rows: DataFrame) -> DataFrame:
    """True class per clip: the smallest target class among the clip's target rows."""
    return rows.groupBy(F.col("slice_file_name").alias("clip_id")).agg(F.min("class").alias("y_true"))


def paired_predictions(preds: DataFrame) -> DataFrame:
    """One row per clip with a usable current prediction from both models."""
    rf = preds.where(F.col("model") == "forest").select(
        "clip_id", F.col("pred").alias("rf_pred"), F.col("confidence").alias("rf_conf")
    )
    nn = preds.where(F.col("model") == "network").select(
        "clip_id", F.col("pred").alias("nn_pred"), F.col("confidence").alias("nn_conf")
    )
    return rf.join(nn, "clip_id", "inner")


def model_accuracy(preds: DataFrame, truths: DataFrame, success_above: float = 0.85) -> DataFrame:
    """Per model: clips scored with truth, correct, accuracy, mean confidence, failures, success flag."""
    scored = preds.join(truths, "clip_id", "inner")
    per_model = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pred") == F.col("y_true")).alias("correct"),
        F.avg("confidence").alias("mean_confidence"),
    )
    n_truth = truths.agg(F.count(F.lit(1)).alias("_n_truth")).withColumn("_k", F.lit(1))
    out = per_model.withColumn("_k", F.lit(1)).join(F.broadcast(n_truth), "_k")
    accuracy = F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double"))
    return out.select(
        "model",
        "n",
        "correct",
        accuracy.alias("accuracy"),
        "mean_confidence",
        (F.col("_n_truth") - F.col("n")).alias("failed"),
        (accuracy > success_above).alias("success"),
    )


def score_failures(scores: DataFrame, truths: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Clips with truth lacking a usable current score of a model: ``(clip_id, model, reason)``."""
    grid = truths.select("clip_id", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    cur = current_scores(scores)
    j = grid.join(cur, ["clip_id", "model"], "left")
    reason = (
        F.when(F.col("score_id").isNull(), "no_score")
        .when(F.col("probs").isNull(), "null_probs")
        .when(F.size("probs") != 9, "bad_width")
    )
    return j.select("clip_id", "model", reason.alias("reason")).where(F.col("reason").isNotNull())


def per_class_accuracy(pairs: DataFrame, truths: DataFrame) -> DataFrame:
    """Per true class over clips scored by both models: clips, each model's accuracy, the better one."""
    j = pairs.join(truths, "clip_id", "inner")
    agg = j.groupBy("y_true").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("rf_pred") == F.col("y_true")).cast("double")).alias("rf_acc"),
        F.avg((F.col("nn_pred") == F.col("y_true")).cast("double")).alias("nn_acc"),
    )
    best = F.when(F.col("rf_acc") > F.col("nn_acc"), "RF").when(F.col("nn_acc") > F.col("rf_acc"), "NN").otherwise("Tie")
    return agg.select("y_true", "n", "rf_acc", "nn_acc", best.alias("best")).orderBy("y_true")


def confusion_matrix(preds: DataFrame, truths: DataFrame, targets: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Counts per (model, truth, prediction) over every pair of target classes, zero cells kept.

    The grid is built by exploding the (small) label list twice, not by a cross join, and the
    counts are one grouped aggregate joined onto it.
    """
    counts = preds.join(truths, "clip_id", "inner").groupBy("model", "y_true", F.col("pred").alias("y_pred")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    names = targets.agg(F.sort_array(F.collect_list("class")).alias("names"))
    grid = names.select(
        F.explode(F.array(*[F.lit(m) for m in models])).alias("model"), "names"
    ).select("model", F.explode("names").alias("y_true"), "names").select(
        "model", "y_true", F.explode("names").alias("y_pred")
    )
    return grid.join(counts, ["model", "y_true", "y_pred"], "left").select(
        "model", "y_true", "y_pred", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per model and class, plus accuracy, macro and weighted rows.

    Works on the confusion table (models x classes x classes rows), so it is tiny whatever the
    number of clips.  Any 0/0 is 0.
    """
    zero = F.lit(0).cast("bigint")
    as_truth = F.struct(
        F.col("y_true").alias("label"),
        F.col("n").alias("support"),
        F.when(F.col("y_true") == F.col("y_pred"), F.col("n")).otherwise(zero).alias("tp"),
        zero.alias("predicted"),
    )
    as_pred = F.struct(F.col("y_pred").alias("label"), zero.alias("support"), zero.alias("tp"), F.col("n").alias("predicted"))
    per = (
        confusion.select("model", F.explode(F.array(as_truth, as_pred)).alias("c"))
        .groupBy("model", F.col("c.label").alias("label"))
        .agg(F.sum("c.support").alias("support"), F.sum("c.tp").alias("tp"), F.sum("c.predicted").alias("predicted"))
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.select("model", "label", p.alias("precision"), r.alias("recall"), "support", "tp")
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    per = per.withColumn("f1", f1)
    summary = per.groupBy("model").agg(
        F.sum("tp").alias("_correct"),
        F.sum("support").alias("_total"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("_correct").cast("double"), F.col("_total").cast("double")), F.lit(0.0))

    def w(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("_total").cast("double")), F.lit(0.0))

    def summary_row(label, p_col, r_col, f_col):
        return F.struct(F.lit(label).alias("label"), p_col.alias("precision"), r_col.alias("recall"), f_col.alias("f1"))

    rows = summary.select(
        "model",
        F.explode(
            F.array(
                summary_row("accuracy", acc, acc, acc),
                summary_row("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf")),
                summary_row("weighted avg", w("_wp"), w("_wr"), w("_wf")),
            )
        ).alias("s"),
        F.col("_total").alias("support"),
    ).select("model", "s.label", "s.precision", "s.recall", "s.f1", F.col("support").cast("bigint"))
    return per.select("model", "label", "precision", "recall", "f1", F.col("support").cast("bigint")).unionByName(rows)


def model_recommendation(accuracy: DataFrame) -> DataFrame:
    """One row: both accuracies, the recommended model, the margin in percentage points, the best accuracy."""
    one = accuracy.agg(
        F.max(F.when(F.col("model") == "forest", F.col("accuracy"))).alias("rf_accuracy"),
        F.max(F.when(F.col("model") == "network", F.col("accuracy"))).alias("nn_accuracy"),
    )
    rf, nn = F.col("rf_accuracy"), F.col("nn_accuracy")
    rec = (
        F.when(rf.isNull() & nn.isNull(), F.lit(None))
        .when(nn.isNull() | (rf > nn), "forest")
        .when(rf.isNull() | (nn > rf), "network")
        .otherwise("either")
    )
    return one.select(
        "rf_accuracy",
        "nn_accuracy",
        rec.alias("recommended"),
        (F.abs(rf - nn) * 100.0).alias("margin_pp"),
        F.greatest(rf, nn).alias("best_accuracy"),
    )


def ensemble(pairs: DataFrame) -> DataFrame:
    """Combine two predictions: agreed class with the mean confidence, else the more confident model.

    The forest wins only when strictly more confident; equal confidence goes to the network.
    """
    agree = F.col("rf_pred") == F.col("nn_pred")
    rf_wins = F.col("rf_conf") > F.col("nn_conf")
    return pairs.select(
        "clip_id",
        "rf_pred",
        "rf_conf",
        "nn_pred",
        "nn_conf",
        F.when(agree, F.col("rf_pred")).when(rf_wins, F.col("rf_pred")).otherwise(F.col("nn_pred")).alias("sound_class"),
        F.when(agree, (F.col("rf_conf") + F.col("nn_conf")) / 2.0)
        .when(rf_wins, F.col("rf_conf"))
        .otherwise(F.col("nn_conf"))
        .alias("confidence"),
        F.when(agree, "both").when(rf_wins, "forest").otherwise("network").alias("agreement"),
    )


def detections(decisions: DataFrame, gate: float = 0.6) -> DataFrame:
    """Decisions with a class and confidence at or above ``gate``."""
    return decisions.where(F.col("sound_class").isNotNull() & (F.col("confidence") >= gate))


def alert_levels(dets: DataFrame, alerts: DataFrame, high: float = 0.8) -> DataFrame:
    """Alert grade of each detection (safety / high / low) with display label and priority.

    ``alerts`` is the alert dimension ``(sound_class, label, priority, alert_message, is_safety)``;
    classes without an entry get label 'other', priority 'low' and are not safety sounds.
    """
    dim = alerts.select("sound_class", F.col("label").alias("_label"), F.col("priority").alias("_priority"), F.col("is_safety").alias("_safety"))
    j = dets.join(dim, "sound_class", "left")
    safety = F.coalesce("_safety", F.lit(False))
    level = F.when((F.col("confidence") >= high) & safety, "safety").when(F.col("confidence") >= high, "high").otherwise("low")
    return j.select(
        *[c for c in dets.columns if c not in ("sound_class", "confidence")],
        "sound_class",
        "confidence",
        level.alias("alert_level"),
        (level == "safety").alias("immediate"),
        F.coalesce("_label", F.lit("other")).alias("label"),
        F.coalesce("_priority", F.lit("low")).alias("priority"),
        percent_text("confidence").alias("confidence_text"),
    )


def agreement_by_class(pairs: DataFrame, truths: DataFrame) -> DataFrame:
    """Per true class: clips scored by both models, how often they agree, and how often both are right."""
    j = pairs.join(truths, "clip_id", "inner")
    agg = j.groupBy("y_true").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rf_pred") == F.col("nn_pred")).alias("agree"),
        F.count_if((F.col("rf_pred") == F.col("y_true")) & (F.col("nn_pred") == F.col("y_true"))).alias("both_right"),
    )
    return agg.select("y_true", "n", "agree", pct(F.col("agree"), F.col("n")).alias("agree_pct"), "both_right")


def report_lines(accuracy: DataFrame) -> DataFrame:
    """Plain-text view of the per-model accuracy table, one line per model."""
    return accuracy.orderBy("model").select(
        F.format_string(
            "%-8s n=%d correct=%d accuracy=%.3f mean_confidence=%.3f failed=%d success=%s",
            "model", "n", "correct", "accuracy", "mean_confidence", "failed", F.col("success").cast("string"),
        ).alias("value")
    )


def threshold_tradeoff(decisions: DataFrame, truths: DataFrame, alerts: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    """Alarms, false alarms and missed sounds of each alertable sound at each confidence threshold (equality alarms).

    Every decision is counted once, in the band of the highest threshold it reaches; the bands are then summed from the top down, so the
    work does not grow with the number of thresholds and only bands x classes rows are summed.
    """
    levels = F.array(*[F.lit(float(t)) for t in sorted(thresholds)])
    reached = F.size(F.filter(levels, lambda t: F.col("confidence") >= t))
    judged = decisions.join(truths, "clip_id")
    bands = judged.groupBy("sound_class", "y_true", reached.alias("band")).agg(F.count(F.lit(1)).alias("clips"))
    alarms = bands.groupBy("sound_class", "band").agg(F.sum("clips").alias("alerts"), F.sum(F.when(F.col("sound_class") == F.col("y_true"), F.col("clips"))).alias("correct"))
    sounds = bands.groupBy(F.col("y_true").alias("sound_class")).agg(F.sum("clips").alias("sounds"))
    grid = alerts.select("sound_class", "is_safety", F.posexplode(levels).alias("place", "threshold")).withColumn("band", F.col("place") + 1)
    above = Window.partitionBy("sound_class").orderBy(F.desc("band"))
    none = F.lit(0).cast("long")
    counted = grid.join(alarms, ["sound_class", "band"], "left").join(sounds, "sound_class", "left").select(
        "sound_class", "threshold", "is_safety", F.coalesce(F.sum("alerts").over(above), none).alias("alerts"), F.coalesce(F.sum("correct").over(above), none).alias("correct"), F.coalesce("sounds", none).alias("sounds")
    )
    missed = F.col("sounds") - F.col("correct")
    return counted.select(
        "sound_class", "threshold", "is_safety", "alerts", "correct", (F.col("alerts") - F.col("correct")).alias("false_alerts"), missed.alias("missed"),
        F.coalesce(F.try_divide("correct", "alerts"), F.lit(0.0)).alias("precision"), F.coalesce(F.try_divide("correct", "sounds"), F.lit(0.0)).alias("recall"),
    )
