"""Live detector on Structured Streaming: closed windows -> user-supplied embedding network ->
mean-pooled vector -> forest and network scores -> ensemble -> confidence gate -> alert grade.

The embedding network is any Python callable mapping one window (a float32 numpy array of
samples) to a 2-D array of frame embeddings; it runs inside an Arrow-batched function, one
batch of windows at a time, and a window it fails on is dropped while the stream goes on.
Both sinks are written per micro-batch into a folder named by the batch id, so a batch that
is replayed after a restart overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.functions import signal as S
from clipworks.functions.parts import in_parts
from clipworks.operators import scoring
from clipworks.session import work_dir
from clipworks.streaming.windows import start_stream

EmbedFn = Callable[[np.ndarray], np.ndarray]

FRAMES = T.ArrayType(T.ArrayType(T.FloatType()))

DETECTIONS = "device_id string, window_no bigint, window_start timestamp, window_end timestamp, sound_class string, confidence double, agreement string, alert_level string, immediate boolean, clock string"
DETECTION_COLUMNS = [column.split()[0] for column in DETECTIONS.split(", ")]


def embedding_udf(embed: EmbedFn):
    """Arrow-batched wrapper of a frame-embedding network; null for a window the network fails on."""

    def one(x):
        try:
            frames = np.asarray(embed(np.asarray(x, dtype=np.float32)), dtype=np.float32)
            if frames.ndim != 2 or frames.shape[0] == 0:
                return None
            return [row.tolist() for row in frames]
        except Exception:
            return None

    @F.pandas_udf(FRAMES)
    def frames_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for (samples,) in in_parts(batches):
            yield pd.Series([one(x) for x in samples])

    return frames_of


def pooled(frames_col: str, dim: int):
    """Element-wise mean over the frames of a window (array of arrays) as a double array."""
    frames = F.col(frames_col)
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.aggregate(frames, F.lit(0.0).cast("double"), lambda a, f: a + f[i].cast("double")) / F.size(frames),
    )


def _predict(model, rows: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    out = model.transform(rows).withColumn("_p", vector_to_array("probability", "float64")).drop(
        "rawPrediction", "probability", "prediction"
    )
    top = F.array_max("_p")
    out = out.withColumn(f"{prefix}_idx", (F.array_position("_p", top) - 1).cast("int")).withColumn(f"{prefix}_conf", top).drop("_p")
    named = labels.select(F.col("label_index").alias(f"{prefix}_idx"), F.col("class").alias(f"{prefix}_pred"))
    return out.join(F.broadcast(named), f"{prefix}_idx", "left").drop(f"{prefix}_idx")


def detect(
    windows: DataFrame,
    embed: EmbedFn,
    dim: int,
    forest,
    network,
    labels: DataFrame,
    alerts: DataFrame,
    gate: float = 0.6,
    min_energy: float | None = None,
) -> DataFrame:
    """Detections of a (streaming or batch) window DataFrame: one row per window that passes the gate.

    With ``min_energy`` windows whose RMS is below it are skipped before they reach the
    network (the live settings' minimum audio energy, 0.005); by default every window is scored.
    """
    emb = embedding_udf(embed)
    if min_energy is not None:
        windows = windows.where(S.rms("samples") >= min_energy)
    vec = windows.select("device_id", "window_no", "window_start", "window_end", emb("samples").alias("_frames"))
    vec = vec.where(F.col("_frames").isNotNull() & F.forall("_frames", lambda f: F.size(f) == dim))
    vec = vec.select("device_id", "window_no", "window_start", "window_end", array_to_vector(pooled("_frames", dim)).alias("features"))
    rf = _predict(forest, vec, labels, "rf")
    both = _predict(network, rf, labels, "nn").withColumnRenamed("device_id", "_dev")
    decided = _ensemble_rows(both)
    dets = scoring.detections(decided, gate)
    graded = scoring.alert_levels(dets, alerts)
    return graded.select(
        F.col("_dev").alias("device_id"), "window_no", "window_start", "window_end",
        "sound_class", "confidence", "agreement", "alert_level", "immediate",
        F.date_format("window_end", "HH:mm:ss").alias("clock"),
    )


def _ensemble_rows(both: DataFrame) -> DataFrame:
    agree = F.col("rf_pred") == F.col("nn_pred")
    rf_wins = F.col("rf_conf") > F.col("nn_conf")
    return both.select(
        "_dev",
        "window_no",
        "window_start",
        "window_end",
        F.when(agree | rf_wins, F.col("rf_pred")).otherwise(F.col("nn_pred")).alias("sound_class"),
        F.when(agree, (F.col("rf_conf") + F.col("nn_conf")) / 2.0).when(rf_wins, F.col("rf_conf")).otherwise(F.col("nn_conf")).alias("confidence"),
        F.when(agree, "both").when(rf_wins, "forest").otherwise("network").alias("agreement"),
    )


def run_live_detection(
    spark: SparkSession,
    windows_stream: DataFrame,
    embed: EmbedFn,
    dim: int,
    forest,
    network,
    labels: DataFrame,
    alerts: DataFrame,
    output_dir: str | None = None,
    min_energy: float | None = None,
    trigger: dict | None = None,
) -> str:
    """Run the detector over a window stream until it is exhausted; returns the output folder.

    ``detections/`` holds every detection, ``safety_alerts/`` the ones needing immediate
    attention, each written per micro-batch (``batch_id=N``) and replaced if the batch is
    replayed.
    """
    return run_detections(spark, detect(windows_stream, embed, dim, forest, network, labels, alerts, min_energy=min_energy), output_dir, trigger)


def detect_with_model(windows: DataFrame, model: PipelineModel, alerts: DataFrame, gate: float = 0.6, min_energy: float | None = None) -> DataFrame:
    """As :func:`detect`, by one saved model from waveform to class (see :mod:`clipworks.operators.sound_models`)."""
    windows = windows.where("size(samples) > 0")
    if min_energy is not None:
        windows = windows.where(S.rms("samples") >= min_energy)
    decided = model.transform(windows).select("device_id", "window_no", "window_start", "window_end", "sound_class", "confidence", "agreement")
    return scoring.alert_levels(scoring.detections(decided, gate), alerts).select(*DETECTION_COLUMNS[:-1], F.date_format("window_end", "HH:mm:ss").alias("clock"))


def run_detections(spark: SparkSession, dets: DataFrame, output_dir: str | None = None, trigger: dict | None = None) -> str:
    """Write a stream of detections and its safety alerts until it is exhausted; see :func:`run_live_detection`."""
    base = (output_dir or work_dir(spark, "live-detection")).rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{base}/detections/batch_id={batch_id}")
        batch.where("immediate").write.mode("overwrite").parquet(f"{base}/safety_alerts/batch_id={batch_id}")
        batch.unpersist()

    start_stream(dets.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/_checkpoints/detections"), trigger=trigger).awaitTermination()
    return base


def read_detections(spark: SparkSession, base: str) -> DataFrame:
    """The detections written so far; a stream that has not closed a window yet has written none."""
    try:
        return spark.read.schema(DETECTIONS).parquet(f"{base}/detections").select(*DETECTION_COLUMNS)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DETECTIONS)
