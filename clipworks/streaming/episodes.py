"""Alert episodes: one warning for each sound, not one for each window.

Closed windows come from the packet stream, one micro-batch after the other.  Each batch is decided by the sound model, its decisions are smoothed
together with the last ones of earlier batches, and runs of one smoothed class become episodes.  What later batches need - a device's last decisions
and its open episode - is a small table written with every batch.  A batch that is replayed after a restart starts from its predecessor's
table and replaces its own output, so nothing is lost or repeated.

All steps of a batch are ordinary joins and bounded windows: a long backlog of one device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import detections as ops
from clipworks.session import work_dir
from clipworks.sources.settings import LiveSettings
from clipworks.streaming.windows import closed_windows, start_stream

DECIDED = "device_id string, window_no bigint, window_start timestamp, sound_class string, confidence double"
DECISIONS = f"{DECIDED}, smoothed_class string, smoothed_confidence double, frame_size int"
OPEN = "device_id string, first_window bigint, last_window bigint, started timestamp, ended timestamp, sound_class string, confidence double"
EPISODES = f"{OPEN}, alert_message string"
SMOOTHED_OVER = 5


def decide(windows: DataFrame, model: PipelineModel, settings: LiveSettings) -> DataFrame:
    """Decisions on full windows that are loud enough to be scored and recognised with enough confidence."""
    heard = model.transform(windows.where(F.col("samples").isNotNull() & (F.col("rms") >= settings.min_audio_energy)))
    return heard.where(F.col("confidence") >= settings.confidence_threshold).select("device_id", "window_no", "window_start", "sound_class", "confidence")


def join_episodes(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Episodes still open and those of a new batch, the first continued by the second where class and window numbers go on."""
    before = earlier.select("device_id", "sound_class", (F.col("last_window") + 1).alias("first_window"), F.struct("first_window", "started", "confidence").alias("before"))
    key = ["device_id", "sound_class", "first_window"]
    names = new.columns
    grown = new.join(before, key, "left").select(
        "device_id", F.coalesce("before.first_window", "first_window").alias("first_window"), "last_window", F.coalesce("before.started", "started").alias("started"), "ended",
        "sound_class", F.greatest("before.confidence", "confidence").alias("confidence"),
    )
    starts = new.select("device_id", "sound_class", (F.col("first_window") - 1).alias("last_window"))
    return grown.select(names).unionByName(earlier.join(starts, ["device_id", "sound_class", "last_window"], "left_anti").select(names))


def run_alert_episodes(
    spark: SparkSession,
    packets: DataFrame,
    model: PipelineModel,
    alerts: DataFrame,
    settings: LiveSettings = LiveSettings(),
    output_dir: str | None = None,
    lateness: str = "10 minutes",
    trigger: dict | None = None,
) -> str:
    """Run the episode stream over a packet stream until it is exhausted; returns the output folder.

    ``decisions/`` holds every decision with its smoothed class and confidence, ``episodes/`` each episode once its device's next window is
    closed.  Running again with the same ``output_dir`` goes on from there.  With settings whose windows do not overlap, a device's last episode stays open until
    the device is heard again.
    """
    base = (output_dir or work_dir(spark, "alert-episodes")).rstrip("/")
    messages = alerts.select("sound_class", F.col("alert_message").alias("_message"))

    def written(df: DataFrame, table: str, batch_id: int, schema: str) -> DataFrame:
        path = f"{base}/{table}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def earlier(table: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{base}/{table}/batch_id={batch_id - 1}")

    def step(windows: DataFrame, batch_id: int) -> None:
        windows.persist()
        closed = windows.groupBy("device_id").agg(F.max("window_no").alias("_closed"))
        decided = written(decide(windows, model, settings), "_state/decided", batch_id, DECIDED)
        known = earlier("_state/last_decisions", batch_id, DECIDED).unionByName(decided)
        smoothed = ops.smoothed(known, SMOOTHED_OVER).join(decided, ["device_id", "window_no"])
        decisions = written(smoothed.select(*(c.split()[0] for c in DECISIONS.split(", "))), "decisions", batch_id, DECISIONS)
        joined = join_episodes(earlier("_state/open_episodes", batch_id, OPEN), ops.episodes(decisions, settings.chunk_duration))
        over = F.coalesce(F.col("last_window") < F.col("_closed"), F.lit(False))
        judged = joined.join(closed, "device_id", "left").withColumn("_over", over).drop("_closed").persist()
        finished = judged.where("_over").drop("_over").join(messages, "sound_class", "left")
        message = F.when(F.col("confidence") >= settings.alert_threshold, F.col("_message"))
        written(finished.select(*(c.split()[0] for c in OPEN.split(", ")), message.alias("alert_message")), "episodes", batch_id, EPISODES)
        written(judged.where("NOT _over").drop("_over"), "_state/open_episodes", batch_id, OPEN)
        recent = ops.latest(known, SMOOTHED_OVER - 1).drop("rank")
        written(recent, "_state/last_decisions", batch_id, DECIDED)
        judged.unpersist()
        windows.unpersist()

    windows = closed_windows(packets, settings.layout, lateness)
    start_stream(windows.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/_checkpoints/episodes"), trigger=trigger).awaitTermination()
    return base


def read_output(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """``decisions`` or ``episodes`` as written so far; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(f"{base}/{table}").select(*(c.split()[0] for c in schema.split(", ")))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
