"""The live detector over recorded packets, run by its settings document."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators.runs import run_starts
from clipworks.operators.sound_models import fixed_clips
from clipworks.operators.windows import cut_windows
from clipworks.plans.cleaning import CleaningInputs
from clipworks.session import cut_lineage
from clipworks.sources.settings import LiveSettings
from clipworks.sources.sinks import write_table


def labelled_sounds(spark: SparkSession, data_dir: str, settings: LiveSettings) -> DataFrame:
    """``clip_id, class, samples`` of the decoded target clips that pass the quality checks, as long and as fast as a live window."""
    checks = CleaningInputs(spark, data_dir)
    good = checks.quality().where("quality_ok").select("clip_id", "class")
    waves = checks.corpus.clip_waves.select("clip_id", "sample_rate", "samples").join(good, "clip_id")
    return fixed_clips(waves, settings.sample_rate, settings.chunk_duration)


def detect_sounds(packets: DataFrame, model: PipelineModel, alerts: DataFrame, settings: LiveSettings = LiveSettings(), output_dir: str | None = None) -> DataFrame:
    """One row per full window: loudness, whether it was scored, its run of silence, and the sound with its alert message.

    Windows below the least energy never reach the network.  ``sound_class`` and ``confidence`` are null for them and below the confidence
    threshold; the message comes with the alert threshold.  With ``output_dir`` the alerts are written to a table of their own.
    """
    # Both branches read one and the same shuffle of the packets.
    windows = cut_windows(packets, settings.layout)
    loud = F.col("rms") >= settings.min_audio_energy
    facts = ["device_id", "window_no", "window_start", "rms"]
    sure = F.col("confidence") >= settings.confidence_threshold
    heard = model.transform(windows.where(loud)).select(*facts, F.lit(True).alias("scored"), F.when(sure, F.col("sound_class")).alias("sound_class"), F.when(sure, F.col("confidence")).alias("confidence"))
    unheard = windows.where(~loud).select(*facts, F.lit(False).alias("scored"), F.lit(None).cast("string").alias("sound_class"), F.lit(None).cast("double").alias("confidence"))
    decided = cut_lineage(heard.unionByName(unheard))
    quiet = run_starts(decided.where(F.col("rms") < settings.silence_threshold).select("device_id", "window_no"), ["device_id"], "window_no")
    runs = quiet.select("device_id", "window_no", (F.col("window_no") - F.col("run_start") + 1).alias("_run"))
    messages = alerts.select("sound_class", F.col("alert_message").alias("_message"))
    run = F.coalesce("_run", F.lit(0).cast("long"))
    found = decided.join(runs, ["device_id", "window_no"], "left").join(messages, "sound_class", "left").select(
        *facts, "scored", run.alias("silent_run"), ((run > 0) & (run % settings.silence_report_interval == 0)).alias("silence_notice"),
        "sound_class", "confidence", F.when(F.col("confidence") >= settings.alert_threshold, F.col("_message")).alias("alert_message"),
    )
    if output_dir is not None:
        write_table(found.where("alert_message IS NOT NULL").select("device_id", "window_no", "window_start", "sound_class", "confidence", "alert_message"), f"{output_dir.rstrip('/')}/alerts")
    return found


def judge_by_notes(
    packets: DataFrame, notes: DataFrame, model: PipelineModel, targets: DataFrame, alerts: DataFrame, settings: LiveSettings = LiveSettings(), output_dir: str | None = None
) -> DataFrame:
    """What the detector made of every sound that a listener noted: its windows, the class heard, and the seconds to the first alert.

    ``heard`` is the most frequent class of the scored windows that lie wholly within the note, before any confidence threshold (the smallest name on
    ties, null without windows).  With ``output_dir`` the alerts that overlap no note of their class are written as false alarms.
    """
    every = replace(settings, confidence_threshold=0.0)
    length = F.expr(f"INTERVAL {round(settings.chunk_duration * 1_000_000)} MICROSECONDS")
    found = cut_lineage(detect_sounds(packets, model, alerts, every).where("scored")).withColumn("window_end", F.col("window_start") + length)
    noted = notes.join(targets.select("class"), "class", "left_semi").select("note_id", "device_id", "class", "heard_from", "heard_to")
    # Notes meet only the windows of their own minutes, however long a device has been running.
    minute = F.floor(F.unix_seconds("window_start") / 60)
    minutes = F.sequence(F.floor((F.unix_seconds("heard_from") - int(settings.chunk_duration) - 1) / 60), F.floor(F.unix_seconds("heard_to") / 60))
    near = noted.withColumn("minute", F.explode(minutes)).join(found.withColumn("minute", minute), ["device_id", "minute"])
    near = near.where((F.col("window_start") < F.col("heard_to")) & (F.col("window_end") > F.col("heard_from")))
    inside = (F.col("window_start") >= F.col("heard_from")) & (F.col("window_end") <= F.col("heard_to"))
    alarm = F.col("alert_message").isNotNull() & (F.col("sound_class") == F.col("class"))
    votes = near.groupBy("note_id", "sound_class").agg(F.count_if(inside).alias("votes"), F.min(F.when(alarm, F.col("window_end"))).alias("alarm"))
    judged = votes.groupBy("note_id").agg(
        F.sum("votes").alias("windows"), F.min_by(F.when(F.col("votes") > 0, F.col("sound_class")), F.struct(-F.col("votes"), "sound_class")).alias("heard"), F.min("alarm").alias("alarm")
    )
    if output_dir is not None:
        right = near.where(alarm).select("device_id", "window_no")
        false = found.where("alert_message IS NOT NULL").join(right, ["device_id", "window_no"], "left_anti")
        write_table(false.select("device_id", "window_no", "window_start", "sound_class", "confidence", "alert_message"), f"{output_dir.rstrip('/')}/false_alarms")
    return noted.join(judged, "note_id", "left").select(
        "note_id", "device_id", "class", F.coalesce("windows", F.lit(0).cast("long")).alias("windows"), "heard", F.coalesce(F.col("heard") == F.col("class"), F.lit(False)).alias("right"),
        ((F.unix_micros("alarm") - F.unix_micros("heard_from")) / 1e6).alias("alert_after"),
    )
