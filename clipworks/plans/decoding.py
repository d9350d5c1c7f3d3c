"""Decoding the corpus: from the stored bytes of its WAV files to the waveform table that cleaning and features start from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage, work_dir
from clipworks.sources.riff import decode_files
from clipworks.sources.sinks import write_table
from clipworks.sources.versions import current_parts, read_current, replace_table


def stored_clips(files: DataFrame, listing: DataFrame) -> DataFrame:
    """``path, clip_id, content`` of the ``.wav`` files that the listing knows."""
    clips = files.where(F.col("path").endswith(".wav")).join(listing.select("path"), "path", "left_semi")
    return clips.select("path", F.substring_index("path", "/", -1).alias("clip_id"), "content")


def decode_corpus(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every listed WAV file decoded to its rate and mono samples, or with the reason why not.

    With ``output_dir`` it writes the waveform table (``clip_waves``, ready to take the place of the stored one), the failed files with their
    reason, and the listed ``.wav`` files whose bytes are not stored.
    """
    c = Corpus(spark, data_dir)
    decoded = decode_files(stored_clips(c.clip_audio, c.clip_files))
    if output_dir is None:
        return decoded
    base = output_dir.rstrip("/")
    decoded = cut_lineage(decoded)
    write_table(decoded.drop("path"), f"{base}/clip_waves.parquet")
    write_table(decoded.where("error IS NOT NULL").select("path", "clip_id", "error"), f"{base}/failed_files")
    absent = c.clip_files.where(F.col("path").endswith(".wav")).join(c.clip_audio.select("path"), "path", "left_anti")
    write_table(absent.select("path", "length"), f"{base}/files_without_bytes")
    return decoded


RUNS = "month date, arrived long, failed long, samples long, total long"


def arrival_month() -> Column:
    """First day of the UTC month in which a listed file arrived, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("modification_time") / 86400).cast("int")), "month")


def refresh_month(spark: SparkSession, data_dir: str, output_dir: str, month: date) -> DataFrame:
    """Decode the files that arrived in ``month`` into the waveform table of ``output_dir``; returns the run's report.

    The month's clips are one part of the table.  Running a month again replaces its part; no other file is decoded.
    """
    c = Corpus(spark, data_dir)
    waves, part = f"{output_dir.rstrip('/')}/clip_waves", month.strftime("%Y-%m")
    arrived = c.clip_files.where(arrival_month() == F.lit(month))
    written = replace_table(decode_files(stored_clips(c.clip_audio, arrived)).drop("path"), waves, part)
    report = written.agg(
        F.lit(month).alias("month"), F.count("clip_id").alias("arrived"), F.count("error").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("samples").isNotNull(), F.size("samples"))), F.lit(0)).cast("long").alias("samples"),
        F.lit(read_current(spark, waves).count()).cast("long").alias("total"),
    )
    return replace_table(report, f"{output_dir.rstrip('/')}/runs", part)


def monthly_corpus_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the waveform table of ``output_dir`` up to date, one run for each month in which files arrived; one row per run.

    Months that an earlier call has finished are left alone, except the last one, in which files may still have arrived.
    """
    base = (output_dir or work_dir(spark, "corpus-refresh")).rstrip("/")
    c = Corpus(spark, data_dir)
    stored = stored_clips(c.clip_audio.select("path", F.lit(None).alias("content")), c.clip_files).select("path")
    months = [r["month"] for r in c.clip_files.join(stored, "path", "left_semi").select(arrival_month().alias("month")).distinct().orderBy("month").collect()]
    done = current_parts(spark, f"{base}/runs")
    for month in months:
        if month.strftime("%Y-%m") not in done or month == months[-1]:
            refresh_month(spark, data_dir, base, month)
    return read_current(spark, f"{base}/runs") if months else spark.createDataFrame([], RUNS)
