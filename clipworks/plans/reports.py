"""Clip reports: for one clip or a batch, the hand-made features, both classifiers' full class
ranking and a silence verdict.

The classifiers are fitted on the 196-wide hand-made vectors of the training split, each
position standardised by the training split's mean and sample deviation: a class-weighted
random forest and a dense network early-stopped on the validation split.  The loudness
figures of the report (RMS, largest amplitude, mean spectral centroid) come from the same
vector, so they describe the analysed audio: the clip's first 3 seconds at 22,050 Hz.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, RandomForestClassificationModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import corpus as corpus_ops
from clipworks.operators import models as model_ops
from clipworks.operators import split as split_ops
from clipworks.plans.features import HANDCRAFTED_NAMES, VECTOR_WIDTH, handcrafted_features
from clipworks.plans.splits import split_rows
from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage
from clipworks.sources.audio import decode_clips
from clipworks.sources.sinks import write_table

SILENT_RMS = 0.005
SILENT_PEAK = 0.02


@dataclass(frozen=True)
class ClipModels:
    """Fitted scaler and classifiers with the class names in label order."""

    scaler: StandardScalerModel
    forest: RandomForestClassificationModel
    network: MultilayerPerceptronClassificationModel
    classes: tuple[str, ...]


def _labelled_vectors(spark: SparkSession, data_dir: str, vectors: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    c = Corpus(spark, data_dir)
    split = split_rows(spark, data_dir).groupBy(F.col("slice_file_name").alias("clip_id")).agg(
        F.min("class").alias("class"), F.min("split").alias("split")
    )
    if vectors is None:
        vectors = handcrafted_features(c.clip_waves.join(split.select("clip_id"), "clip_id", "left_semi"))
    labels = corpus_ops.label_encoding(c.target_classes)
    matrix = vectors.join(split, "clip_id").join(labels, "class").select(
        "clip_id", "split", "class", F.col("features").alias("vector"), "label_index"
    )
    return matrix, labels


def fit_clip_models(
    spark: SparkSession,
    data_dir: str,
    vectors: DataFrame | None = None,
    forest: model_ops.ForestSettings = model_ops.ForestSettings(),
    network: model_ops.NetworkSettings = model_ops.NetworkSettings(),
) -> ClipModels:
    """Fit the scaler, the weighted forest and the early-stopped network on the split's hand-made vectors.

    ``vectors`` (``clip_id``, ``features``) may be passed when already computed; otherwise
    they are computed for the split clips.
    """
    matrix, labels = _labelled_vectors(spark, data_dir, vectors)
    matrix = cut_lineage(matrix)
    classes = tuple(r["class"] for r in labels.orderBy("label_index").collect())
    is_train = F.col("split") == "train"
    weights = split_ops.class_weights(matrix.where(is_train).select("class"))
    rows = model_ops.model_frame(matrix, len(classes), weights).withColumnRenamed("features", "raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(rows.where(is_train))
    scaled = cut_lineage(scaler.transform(rows).drop("raw"))
    fitted_forest = model_ops.fit_forest(scaled.where(is_train), forest)
    fitted_network, _, _ = model_ops.fit_network_early_stopping(
        scaled.where(is_train), scaled.where(F.col("split") == "validation"), VECTOR_WIDTH, len(classes), network
    )
    return ClipModels(scaler, fitted_forest, fitted_network, classes)


def ranking(probs: Column, classes: tuple[str, ...]) -> Column:
    """All classes as ``struct(class, prob)``, most probable first (ties by class name)."""
    names = F.array(*[F.lit(c) for c in classes])
    pairs = F.transform(probs, lambda p, i: F.struct(F.element_at(names, i + 1).alias("class"), p.alias("prob")))

    def order(a, b):
        return (
            F.when(a["prob"] > b["prob"], -1)
            .when(a["prob"] < b["prob"], 1)
            .when(a["class"] < b["class"], -1)
            .when(a["class"] > b["class"], 1)
            .otherwise(0)
        )

    return F.array_sort(pairs, order)


def _position(name: str) -> Column:
    return F.col("vector")[HANDCRAFTED_NAMES.index(name)].cast("double")


def clip_report(vectors: DataFrame, models: ClipModels) -> DataFrame:
    """One row per clip of ``vectors`` (``clip_id``, ``features``): loudness, silence flag and both rankings."""
    base = vectors.select("clip_id", F.col("features").alias("vector"), array_to_vector("features").alias("raw"))
    scaled = models.scaler.transform(base).drop("raw")
    forest = models.forest.copy().setProbabilityCol("_fp").setRawPredictionCol("_fr").setPredictionCol("_fc")
    network = models.network.copy().setProbabilityCol("_np").setRawPredictionCol("_nr").setPredictionCol("_nc")
    scored = network.transform(forest.transform(scaled))
    mean, std = _position("sample_mean"), _position("sample_std")
    rms = F.sqrt(std * std + mean * mean)
    peak = F.greatest(F.abs(_position("sample_max")), F.abs(_position("sample_min")))
    out = scored.select(
        "clip_id",
        rms.alias("rms_energy"),
        peak.alias("max_amplitude"),
        _position("centroid_mean").alias("centroid_mean"),
        ((rms < SILENT_RMS) & (peak < SILENT_PEAK)).alias("is_silent"),
        ranking(vector_to_array("_fp", "float64"), models.classes).alias("forest_ranking"),
        ranking(vector_to_array("_np", "float64"), models.classes).alias("network_ranking"),
        F.col("vector").alias("features"),
    )
    return out.select(
        "clip_id",
        "rms_energy",
        "max_amplitude",
        "centroid_mean",
        "is_silent",
        F.col("forest_ranking")[0]["class"].alias("forest_class"),
        F.col("forest_ranking")[0]["prob"].alias("forest_confidence"),
        "forest_ranking",
        F.col("network_ranking")[0]["class"].alias("network_class"),
        F.col("network_ranking")[0]["prob"].alias("network_confidence"),
        "network_ranking",
        "features",
    )


def single_clip_report(
    spark: SparkSession, data_dir: str, clip_ids: list[str] | None = None, models: ClipModels | None = None
) -> DataFrame:
    """Report of the clips named in ``clip_ids`` (every decoded clip when ``None``).

    Without ``models`` the classifiers are first fitted on the corpus's own training split.
    """
    waves = Corpus(spark, data_dir).clip_waves
    if clip_ids is not None:
        waves = waves.where(F.col("clip_id").isin(list(clip_ids)))
    vectors = cut_lineage(handcrafted_features(waves))
    if models is None:
        models = fit_clip_models(spark, data_dir, vectors if clip_ids is None else None)
    return clip_report(vectors, models)


def save_clip_models(models: ClipModels, path: str) -> str:
    """Store the scaler, both classifiers and the class order below ``path`` (a new folder)."""
    base = path.rstrip("/")
    models.scaler.write().save(f"{base}/scaler")
    models.forest.write().save(f"{base}/forest")
    models.network.write().save(f"{base}/network")
    spark = SparkSession.getActiveSession()
    classes = spark.createDataFrame([(i, c) for i, c in enumerate(models.classes)], "label_index int, class string")
    write_table(classes.coalesce(1), f"{base}/classes")
    return base


def load_clip_models(path: str) -> ClipModels:
    """Models stored by :func:`save_clip_models`."""
    base = path.rstrip("/")
    spark = SparkSession.getActiveSession()
    classes = tuple(r["class"] for r in spark.read.parquet(f"{base}/classes").orderBy("label_index").collect())
    return ClipModels(
        StandardScalerModel.load(f"{base}/scaler"),
        RandomForestClassificationModel.load(f"{base}/forest"),
        MultilayerPerceptronClassificationModel.load(f"{base}/network"),
        classes,
    )


def load_first(paths: list[str], loader=load_clip_models) -> ClipModels:
    """The models from the first of ``paths`` that loads: a preferred set, then its fallbacks."""
    problems = []
    for p in paths:
        try:
            return loader(p)
        except Exception as e:
            problems.append(f"{p}: {type(e).__name__}")
    raise FileNotFoundError("no loadable models: " + "; ".join(problems))


def handcrafted_model_accuracy(spark: SparkSession, data_dir: str, models: ClipModels | None = None) -> DataFrame:
    """Held-out accuracy of the classifiers on hand-made vectors: per split and model, clips, correct, accuracy.

    Without ``models`` they are fitted on the training split first; the validation and test
    rows are then clips neither classifier saw while fitting.
    """
    matrix, _ = _labelled_vectors(spark, data_dir, None)
    matrix = cut_lineage(matrix)
    if models is None:
        models = fit_clip_models(spark, data_dir, matrix.select("clip_id", F.col("vector").alias("features")))
    report = clip_report(matrix.select("clip_id", F.col("vector").alias("features")), models)
    truth = matrix.select("clip_id", "split", F.col("class").alias("y_true"))
    scored = report.join(truth, "clip_id").select(
        "split",
        F.explode(
            F.array(
                F.struct(F.lit("forest").alias("model"), F.col("forest_class").alias("pred")),
                F.struct(F.lit("network").alias("model"), F.col("network_class").alias("pred")),
            )
        ).alias("m"),
        "y_true",
    )
    return (
        scored.groupBy("split", F.col("m.model").alias("model"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("m.pred") == F.col("y_true")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def file_report(spark: SparkSession, path: str, models: ClipModels, glob: str = "*.wav") -> DataFrame:
    """Report of WAV files on disk (one file, or every match of ``glob`` below a folder), like that of corpus clips.

    Files that cannot be decoded, or decode to no samples, give no row; the decode table of
    :func:`clipworks.sources.audio.decode_clips` says why.
    """
    waves = decode_clips(spark, path, glob).where(F.size("samples") > 0)
    return clip_report(handcrafted_features(waves), models)
