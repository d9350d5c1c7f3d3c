"""One saved model from waveform to sound class, used for recorded clips and live windows alike.

The pipeline's first stage embeds fixed-length clips with an audio network that its user supplies; then come the forest and the dense
network, and the last stage combines their verdicts.  Because the embedding is part of the model, clips and windows cannot end up in different
feature spaces.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions.parts import in_parts
from clipworks.operators import models as ops
from clipworks.operators.inference import fixed_clip
from clipworks.operators.split import class_weights
from clipworks.session import cut_lineage


class SoundEmbedder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``: the mean over the frame vectors that a network gives for ``samples`` of ``length`` values.

    ``network`` names a loader as ``package.module:function``; it must be importable where the tasks run.  It is called once for each task and returns
    a function from a block of clips (clips x samples) to their frame vectors (clips x frames x values): one call serves up to ``batch`` clips.
    """

    network = Param(Params._dummy(), "network", "loader of the audio network, as package.module:function", TypeConverters.toString)
    length = Param(Params._dummy(), "length", "samples of a clip", TypeConverters.toInt)
    batch = Param(Params._dummy(), "batch", "most clips of one call", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, network: str = "", length: int = 48000, batch: int = 64):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(length=48000, batch=64)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        module, name = self.getOrDefault(self.network).split(":")

        def load() -> Callable[[np.ndarray], np.ndarray]:
            network = getattr(importlib.import_module(module), name)()
            return lambda clips: np.asarray(network(clips), np.float32).mean(axis=1)

        embed = predict_batch_udf(load, return_type=T.ArrayType(T.FloatType()), batch_size=self.getOrDefault(self.batch), input_tensor_shapes=[[self.getOrDefault(self.length)]])
        return dataset.withColumn("features", array_to_vector(embed("samples")))


class SoundVerdict(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``sound_class``, ``confidence`` and ``agreement`` from both classifiers' probabilities.

    Equal verdicts share their mean confidence; else the more confident classifier decides, the dense network on equality.
    """

    classes = Param(Params._dummy(), "classes", "class names in label order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, classes: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = F.array(*map(F.lit, self.getOrDefault(self.classes)))

        def verdict(column: str) -> Column:
            chances = vector_to_array(column, "float64")
            return F.struct(F.array_max(chances).alias("confidence"), F.element_at(names, F.array_position(chances, F.array_max(chances)).cast("int")).alias("name"))

        both = dataset.withColumn("_forest", verdict("forest_probability")).withColumn("_network", verdict("network_probability"))
        forest, network = F.col("_forest"), F.col("_network")
        agree, forest_wins = forest["name"] == network["name"], forest["confidence"] > network["confidence"]
        return both.select(
            *dataset.columns,
            F.when(forest_wins, forest["name"]).otherwise(network["name"]).alias("sound_class"),
            F.when(agree, (forest["confidence"] + network["confidence"]) / 2).when(forest_wins, forest["confidence"]).otherwise(network["confidence"]).alias("confidence"),
            F.when(agree, "both").when(forest_wins, "forest").otherwise("network").alias("agreement"),
        )


def fixed_clips(waves: DataFrame, rate: int, seconds: float) -> DataFrame:
    """``waves`` with ``samples`` brought to ``rate`` and to exactly ``seconds``, in place of ``sample_rate``; clips without samples go."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def fixed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for samples, rates in in_parts(batches):
            yield pd.Series([fixed_clip(x, r, rate, seconds) for x, r in zip(samples, rates)])

    heard = waves.where("sample_rate > 0 AND size(samples) > 0")
    return heard.withColumn("samples", fixed("samples", "sample_rate")).drop("sample_rate")


def fit_sound_model(
    clips: DataFrame, embedder: SoundEmbedder, forest: ops.ForestSettings = ops.ForestSettings(), network: ops.NetworkSettings = ops.NetworkSettings()
) -> PipelineModel:
    """Fit both classifiers on ``clips`` (``clip_id, class, samples``), weighted by the rarity of their class.

    A fifth of the clips, chosen by their id, tells the dense network when to stop; the forest learns from all.
    """
    rows = embedder.transform(clips).select("clip_id", "class", "features")
    rows = rows.join(class_weights(clips.select("class")).select("class", "weight"), "class")
    names = [r["class"] for r in clips.select("class").distinct().orderBy("class").collect()]
    index = F.array_position(F.array(*map(F.lit, names)), F.col("class")) - 1
    label = index.cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(names)}})
    # A seeded fit draws its samples by row position: the same clips must come in the same order.
    rows = cut_lineage(rows.select("clip_id", "weight", "features", label).repartition("clip_id").sortWithinPartitions("clip_id"))
    kept = F.pmod(F.xxhash64("clip_id"), F.lit(5)) == 0
    width = rows.first()["features"].size
    trees = ops.fit_forest(rows, forest)
    layers, _, _ = ops.fit_network_early_stopping(rows.where(~kept), rows.where(kept), width, len(names), network)
    for name, model in (("forest", trees), ("network", layers)):
        model.setProbabilityCol(f"{name}_probability").setPredictionCol(f"{name}_prediction").setRawPredictionCol(f"{name}_raw")
    return PipelineModel([embedder, trees, layers, SoundVerdict(classes=names)])
