"""Classifiers over pooled clip vectors (MLlib): a class-weighted random forest and a dense
network trained in rounds with early stopping on validation accuracy.

Labels are the 0-based alphabetical indices of the target classes; the label column carries
nominal metadata with the number of classes, so every model emits one probability per
class even when a class is absent from training.  Predictions use the first index of the
largest probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.operators import dense
from clipworks.sources.sinks import require_rows


@dataclass(frozen=True)
class ForestSettings:
    """Forest shape: 300 trees, depth at most 25, one row per leaf at least, seed 42."""

    num_trees: int = 300
    max_depth: int = 25
    min_instances_per_node: int = 1
    seed: int = 42
    feature_subset: str = "sqrt"


@dataclass(frozen=True)
class NetworkSettings:
    """Dense network: hidden layers, iterations per round, patience and round limit of early stopping, rows that learn together."""

    hidden: tuple[int, ...] = (512, 256, 128, 64)
    iterations_per_round: int = 5
    patience: int = 15
    max_rounds: int = 100
    seed: int = 42
    shard_rows: int = 2048


def model_frame(matrix: DataFrame, n_classes: int, weights: DataFrame | None = None) -> DataFrame:
    """``(clip_id, split, class, features, label[, weight])`` from training-matrix rows."""
    label = F.col("label_index").cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    out = matrix.select("clip_id", "split", "class", array_to_vector("vector").alias("features"), label)
    if weights is not None:
        out = out.join(weights.select("class", "weight"), "class", "left").withColumn(
            "weight", F.coalesce("weight", F.lit(1.0))
        )
    return out


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()):
    """Fit the forest; stops with :class:`clipworks.sources.sinks.EmptyResultError` when ``train`` is empty."""
    require_rows(train, "forest training")
    forest = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy=settings.feature_subset,
        seed=settings.seed,
        weightCol="weight",
        labelCol="label",
        featuresCol="features",
    )
    return forest.fit(train)


def scored(model, rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Probabilities per clip, the predicted class (first largest probability) and its confidence."""
    out = model.transform(rows).select("clip_id", "class", vector_to_array("probability", "float64").alias("probs"))
    top = F.array_max("probs")
    pred_index = (F.array_position("probs", top) - 1).cast("int")
    with_idx = out.select("clip_id", F.col("class").alias("y_true"), pred_index.alias("_pi"), top.alias("confidence"), "probs")
    return with_idx.join(labels, with_idx["_pi"] == labels["label_index"], "left").select(
        "clip_id", "y_true", F.col(labels.columns[0]).alias("pred"), "confidence", "probs"
    )


def split_accuracy(predictions: DataFrame) -> DataFrame:
    """Per split: rows, correct predictions, accuracy."""
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == F.col("y_true")).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def fit_network_early_stopping(train: DataFrame, validation: DataFrame, n_features: int, n_classes: int, settings: NetworkSettings = NetworkSettings()):
    """Fit the dense network in rounds, continuing from the previous round's weights; rows count by their ``weight``, if they have one.

    After each round the validation accuracy is measured; the best round's model is kept and
    training stops after ``patience`` rounds without gain or ``max_rounds`` rounds.
    Returns ``(best_model, rounds_run, best_accuracy)``.
    """
    require_rows(train, "network training")
    layers = [n_features, *settings.hidden, n_classes]
    # Without iterations a fit only wraps weights into a model: the seeded ones here, the trained ones below.
    untrained = MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=settings.seed, labelCol="label", featuresCol="features")
    example = train.limit(1)
    weights = untrained.fit(example).weights.toArray()
    learnt, held = dense.shards_of(train, settings.shard_rows), dense.shards_of(validation, settings.shard_rows)
    total, n = learnt.map(lambda shard: float(shard[2].sum(dtype="float64"))).sum(), held.map(lambda shard: len(shard[1])).sum()
    best, best_acc, since_best = None, -1.0, 0
    rounds = 0
    for rounds in range(1, settings.max_rounds + 1):
        weights = dense.train_round(learnt, weights, layers, settings.iterations_per_round, total)
        acc = dense.correct_rows(held, weights, layers) / n if n else 0.0
        if acc > best_acc:
            best, best_acc, since_best = weights, acc, 0
        else:
            since_best += 1
            if since_best >= settings.patience:
                break
    learnt.unpersist()
    held.unpersist()
    return untrained.setInitialWeights(Vectors.dense(best)).fit(example), rounds, best_acc
