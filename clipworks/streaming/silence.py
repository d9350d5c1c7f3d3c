"""Streaming silence monitor: a notice each time a microphone has stayed silent for another ``every`` consecutive live windows.

Closed windows come from the packet stream in micro-batches; a device's windows close in order, so its runs can be continued from batch to batch.  What
a batch leaves behind is one row for each device that is silent at its end.  A loud or missing window ends a run.

Within a batch the runs are found by joins and bounded windows: a backlog of one device is spread over many tasks, and the notices do not depend on how
the windows were dealt to files or tasks.  A batch that is replayed after a restart starts from its predecessor's rows and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators.packets import WindowGeometry
from clipworks.operators.runs import run_starts
from clipworks.session import work_dir
from clipworks.streaming.windows import closed_windows, read_packet_stream, start_stream

NOTICES = "device_id string, first_window bigint, window_no bigint, windows bigint, silent_from timestamp, silent_until timestamp"
SILENT = "device_id string, window_no bigint, window_start timestamp"
OPEN_RUNS = "device_id string, first_window bigint, last_window bigint, silent_from timestamp"


def continued_runs(silent: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Silent windows (each once; read three times) with ``first_window`` and ``silent_from`` of their run, which may have begun in ``open_runs``."""
    runs = run_starts(silent, ["device_id"], "window_no")
    begins = silent.select("device_id", F.col("window_no").alias("run_start"), F.col("window_start").alias("_from"))
    before = open_runs.select("device_id", (F.col("last_window") + 1).alias("run_start"), F.col("first_window").alias("_first"), F.col("silent_from").alias("_earlier"))
    return runs.join(begins, ["device_id", "run_start"]).join(before, ["device_id", "run_start"], "left").select(
        "device_id", "window_no", "window_start", F.coalesce("_first", "run_start").alias("first_window"), F.coalesce("_earlier", "_from").alias("silent_from")
    )


def run_silence_monitor(
    spark: SparkSession,
    packets: DataFrame,
    output_dir: str,
    silent_below: float = 0.01,
    every: int = 10,
    lateness: str = "10 minutes",
    g: WindowGeometry = WindowGeometry(),
    trigger: dict | None = None,
) -> str:
    """Run the monitor over a packet stream until it is exhausted; returns the notice table's path.  Running again resumes from the saved progress."""
    base = output_dir.rstrip("/")
    length = F.expr(f"INTERVAL {g.window_ms} MILLISECONDS")

    def written(df: DataFrame, table: str, batch_id: int, schema: str) -> DataFrame:
        path = f"{base}/{table}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def step(windows: DataFrame, batch_id: int) -> None:
        # The samples stay behind: only the loudness of the windows is kept for the batch.
        levels = written(windows.select("device_id", "window_no", "window_start", "rms"), "levels", batch_id, f"{SILENT}, rms double")
        silent = levels.where(F.col("rms") < silent_below).drop("rms")
        before = spark.createDataFrame([], OPEN_RUNS) if batch_id == 0 else spark.read.schema(OPEN_RUNS).parquet(f"{base}/_state/open_runs/batch_id={batch_id - 1}")
        runs = written(continued_runs(silent, before), "_state/runs", batch_id, f"{SILENT}, first_window bigint, silent_from timestamp")
        windows_so_far = F.col("window_no") - F.col("first_window") + 1
        notices = runs.where(windows_so_far % every == 0).select(
            "device_id", "first_window", "window_no", windows_so_far.alias("windows"), "silent_from", (F.col("window_start") + length).alias("silent_until")
        )
        written(notices, "silence_notices", batch_id, NOTICES)
        newest = levels.groupBy("device_id").agg(F.max("window_no").alias("window_no"))
        still = runs.join(newest, ["device_id", "window_no"]).select("device_id", "first_window", F.col("window_no").alias("last_window"), "silent_from")
        written(still.unionByName(before.join(newest, "device_id", "left_anti")), "_state/open_runs", batch_id, OPEN_RUNS)

    windows = closed_windows(packets, g.layout, lateness)
    start_stream(windows.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/_checkpoints/silence"), trigger=trigger).awaitTermination()
    return f"{base}/silence_notices"


def silence_notice_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, lateness: str = "10 minutes", files_per_trigger: int | None = None
) -> DataFrame:
    """The silence monitor over the packets of ``data_dir``; its notices read back from the sink.

    ``lateness`` is how late a packet may come: a window is judged once the newest capture time is that far beyond its end.
    """
    base = (output_dir or work_dir(spark, "silence-monitor")).rstrip("/")
    packets = read_packet_stream(spark, data_dir, files_per_trigger=files_per_trigger)
    path = run_silence_monitor(spark, packets, base, lateness=lateness)
    return spark.read.schema(NOTICES).parquet(path).select(*(c.split()[0] for c in NOTICES.split(", ")))
