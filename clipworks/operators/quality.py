"""Decode checks, clip quality metrics and the cleaning filter.

The waveform table is the widest in the corpus (tens of thousands of floats per clip).
Every metric here is computed on the waveform scan itself, and only the scalar results are
joined or grouped, so sample arrays never enter a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions import signal as S
from clipworks.functions import timbre as TB
from clipworks.functions.columns import expected_path, pct
from clipworks.schemas import CLIP_META_COLUMNS


@dataclass(frozen=True)
class QualityLimits:
    """Pass limits of a clip: duration band in seconds (inclusive), minimum RMS, maximum silent share."""

    min_duration: float = 0.5
    max_duration: float = 10.0
    min_rms: float = 0.001
    max_silence_ratio: float = 0.9
    silence_share_of_peak: float = 0.01


def wave_status(waves: DataFrame) -> DataFrame:
    """Per waveform row: ``clip_id``, whether decoding failed, whether the payload is empty, and the error text."""
    return waves.select(
        "clip_id",
        (F.col("error").isNotNull() | F.col("samples").isNull()).alias("_decode_error"),
        (F.size("samples") == 0).alias("_empty"),
        F.col("error").alias("_error"),
    )


def wave_facts(waves: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Scalars only, one row per waveform row: decode status and, for clips with samples,
    duration, RMS, peak and silent share.

    Everything the cleaning checks take from the samples, computed in one pass over the
    waveform scan.  The decode check, the quality table and the fold health all read this
    table, so a job that materialises it once reads the (wide) sample arrays once.
    """
    has = F.col("samples").isNotNull() & (F.size("samples") > 0)
    base = waves.select("clip_id", "sample_rate", "samples", "error", F.when(has, S.peak("samples")).alias("peak"))
    return base.select(
        "clip_id",
        "sample_rate",
        (F.col("error").isNotNull() | F.col("samples").isNull()).alias("_decode_error"),
        (F.size("samples") == 0).alias("_empty"),
        F.col("error").alias("_error"),
        has.alias("_has_samples"),
        F.when(has, F.try_divide(F.size("samples").cast("double"), F.col("sample_rate").cast("double"))).alias("duration"),
        F.when(has, S.rms("samples")).alias("rms_energy"),
        "peak",
        F.when(has, S.silence_ratio("samples", F.col("peak"), limits.silence_share_of_peak)).alias("silence_ratio"),
    )


def names_with_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per distinct clip name of ``rows``: whether any of its rows has a file at its expected path."""
    keys = rows.select("slice_file_name", "fold").distinct().withColumn("_path", expected_path())
    listing = files.select(F.col("path").alias("_path")).withColumn("_hit", F.lit(True))
    return (
        keys.join(listing, "_path", "left")
        .groupBy("slice_file_name")
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("has_file"))
    )


def decode_validation(rows: DataFrame, files: DataFrame, facts: DataFrame) -> DataFrame:
    """Outcome of every decoded clip of ``rows``: valid, or Missing / Error / Corrupted with detail.

    ``facts`` is the :func:`wave_facts` table of the waveforms.  Missing: no row of the name
    has a file at its expected path.  Error: the decoder reported an error or gave no
    samples.  Corrupted: decoded to zero samples.
    """
    status = facts.select("clip_id", "_decode_error", "_empty", "_error")
    checked = names_with_file(rows, files).join(
        status, F.col("slice_file_name") == F.col("clip_id"), "inner"
    )
    reason = (
        F.when(~F.col("has_file"), "Missing")
        .when(F.col("_decode_error"), "Error")
        .when(F.col("_empty"), "Corrupted")
    )
    return checked.select(
        "clip_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason == "Error", F.col("_error")).alias("detail"),
    )


def failures(validation: DataFrame) -> DataFrame:
    """The error table: rows of a validation result that failed, ``(clip_id, reason, detail)``."""
    return validation.where(~F.col("valid")).select("clip_id", "reason", "detail")


def invalid_reason_counts(validation: DataFrame) -> DataFrame:
    """Clips per decode outcome (``Valid`` for passing clips) and the failure total on every row."""
    counts = validation.groupBy(F.coalesce("reason", F.lit("Valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The window runs over the aggregated outcomes (a handful of rows), not over clips.
    total_failed = F.sum(F.when(F.col("outcome") != "Valid", F.col("n")).otherwise(0)).over(Window.partitionBy())
    return counts.select("outcome", "n", F.coalesce(total_failed, F.lit(0)).cast("bigint").alias("n_failed"))


def signal_levels(waves: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Duration, RMS, peak and silent share of every non-empty waveform, computed on the scan."""
    return levels_of(wave_facts(waves, limits))


def levels_of(facts: DataFrame) -> DataFrame:
    """The loudness columns of the clips of a :func:`wave_facts` table that have samples."""
    return facts.where("_has_samples").select("clip_id", "duration", "rms_energy", "peak", "silence_ratio")


def clip_quality(
    rows: DataFrame, validation: DataFrame, facts: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Quality metrics and pass flags of every valid clip, with its (smallest) target class.

    ``facts`` is the :func:`wave_facts` table, computed with the same ``limits``.
    """
    classes = rows.groupBy("slice_file_name").agg(F.min("class").alias("class"))
    valid = validation.where("valid").select("clip_id")
    levels = levels_of(facts).join(valid, "clip_id", "left_semi")
    q = levels.join(classes, F.col("clip_id") == F.col("slice_file_name"), "inner")
    duration_ok = F.col("duration").between(limits.min_duration, limits.max_duration)
    energy_ok = F.col("rms_energy") >= limits.min_rms
    silence_ok = F.col("silence_ratio") <= limits.max_silence_ratio
    return q.select(
        "clip_id",
        "class",
        "duration",
        "rms_energy",
        "peak",
        "silence_ratio",
        duration_ok.alias("duration_ok"),
        energy_ok.alias("energy_ok"),
        silence_ok.alias("silence_ok"),
        (duration_ok & energy_ok & silence_ok).alias("quality_ok"),
    )


def quality_issue_counts(quality: DataFrame) -> DataFrame:
    """One row: clips analysed, failures of each check, passes and pass share, in a single pass."""
    agg = quality.agg(
        F.count(F.lit(1)).alias("analysed"),
        F.count_if(~F.col("duration_ok")).alias("duration_fail"),
        F.count_if(~F.col("energy_ok")).alias("energy_fail"),
        F.count_if(~F.col("silence_ok")).alias("silence_fail"),
        F.count_if("quality_ok").alias("passed"),
    )
    return agg.withColumn("pass_pct", pct(F.col("passed"), F.col("analysed")))


def cleaned_rows(rows: DataFrame, quality: DataFrame) -> DataFrame:
    """Target rows whose clip passed quality, matched by clip name (never by position)."""
    passed = quality.where("quality_ok").select(F.col("clip_id").alias("slice_file_name"))
    return rows.join(passed, "slice_file_name", "left_semi").select(*CLIP_META_COLUMNS, "target_class_id")


def retention_by_class(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per class before and after cleaning, removed rows and kept share, plus a total row."""
    tagged = before.select("class", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select("class", F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    agg = tagged.rollup("class").agg(
        F.sum("_b").cast("bigint").alias("before"),
        F.sum("_a").cast("bigint").alias("after"),
        F.grouping_id().alias("gid"),
    )
    return agg.where(F.col("before") > 0).select(
        "class",
        (F.col("gid") == 1).alias("is_total"),
        "before",
        "after",
        (F.col("before") - F.col("after")).alias("removed"),
        pct(F.col("after"), F.col("before")).alias("kept_pct"),
    )


def fold_health(rows: DataFrame, files: DataFrame, facts: DataFrame, quality: DataFrame) -> DataFrame:
    """Per fold: distinct clips, clips with a file, decoded, failed decodes and quality passes (``facts``: :func:`wave_facts`)."""
    keys = rows.where(F.col("fold").isNotNull()).select("slice_file_name", "fold").distinct()
    listing = files.select(F.col("path").alias("_path")).withColumn("_hit", F.lit(True))
    status = facts.select(
        F.col("clip_id").alias("slice_file_name"),
        F.col("_has_samples").alias("_decoded"),
        (F.col("_decode_error") | F.col("_empty")).alias("_failed"),
    )
    passed = quality.where("quality_ok").select(F.col("clip_id").alias("slice_file_name"), F.lit(True).alias("_pass"))
    j = (
        keys.withColumn("_path", expected_path())
        .join(listing, "_path", "left")
        .join(status, "slice_file_name", "left")
        .join(passed, "slice_file_name", "left")
    )
    with_file = F.coalesce("_hit", F.lit(False))
    decoded = with_file & F.coalesce("_decoded", F.lit(False))
    return j.groupBy("fold").agg(
        F.count(F.lit(1)).alias("clips"),
        F.count_if(with_file).alias("with_file"),
        F.count_if(decoded).alias("decoded"),
        F.count_if(with_file & F.coalesce("_failed", F.lit(False))).alias("failed"),
        F.count_if(decoded & F.coalesce("_pass", F.lit(False))).alias("passed"),
    )


def silence_flags(waves: DataFrame, max_rms: float = 0.005, max_peak: float = 0.02) -> DataFrame:
    """Loudness and peak of every non-empty clip and whether both are strictly below the silence limits."""
    levels = waves.where(F.size("samples") > 0).select("clip_id", S.rms("samples").alias("rms"), S.peak("samples").alias("peak"))
    return levels.withColumn("is_silent", (F.col("rms") < max_rms) & (F.col("peak") < max_peak))


def fixed_length_clips(waves: DataFrame, seconds: float = 3.0, normalise_above: float = 1.0) -> DataFrame:
    """Every decoded clip brought to ``floor(seconds * rate)`` samples: peak-normalised if needed, then cut or zero padded."""
    length = F.floor(F.lit(seconds) * F.col("sample_rate")).cast("int")
    base = waves.where(F.col("samples").isNotNull()).select(
        "clip_id", "sample_rate", "samples", S.peak("samples").alias("_peak"), length.alias("_len")
    )
    normalised = S.normalise_peak("samples", F.col("_peak"), normalise_above)
    n = F.size("samples")
    return base.select(
        "clip_id",
        "sample_rate",
        S.pad_or_cut(normalised, F.col("_len")).alias("samples"),
        n.cast("int").alias("n_orig"),
        (n < F.col("_len")).alias("padded"),
        (n > F.col("_len")).alias("cut"),
    )


def sample_statistics(waves: DataFrame) -> DataFrame:
    """Mean, population std, max, min and median of each non-empty clip, in double.

    The sorted samples are projected first (native ``sort_array``) and read several times by
    the median, so the optimiser keeps them as one computed column.
    """
    base = waves.where(F.size("samples") > 0).select(
        "clip_id", "samples", S.mean("samples").alias("mean"), F.sort_array("samples").alias("_sorted")
    )
    return base.select(
        "clip_id",
        "mean",
        S.std_pop("samples", F.col("mean")).alias("std"),
        F.array_max("samples").cast("double").alias("max"),
        F.array_min("samples").cast("double").alias("min"),
        S.median_of_sorted("_sorted").alias("median"),
    )


def resampled_clips(waves: DataFrame, rate: int = 16000, seconds: float | None = None) -> DataFrame:
    """Decoded clips converted to ``rate`` samples per second (band-limited), in float32.

    With ``seconds`` only each clip's first ``seconds`` at its own rate are converted, the way
    a decoder reading a fixed duration would.  Undecoded clips are left out; empty ones stay empty.
    """
    base = waves.where(F.col("samples").isNotNull() & F.col("sample_rate").isNotNull())
    samples = F.col("samples")
    if seconds is not None:
        samples = F.slice(samples, 1, F.floor(F.lit(seconds) * F.col("sample_rate")).cast("int"))
    converted = base.select(
        "clip_id",
        F.col("sample_rate").alias("source_rate"),
        F.lit(int(rate)).alias("sample_rate"),
        TB.resampled(samples, F.col("sample_rate"), F.lit(float(rate))).alias("samples"),
    )
    return converted.withColumn("n_samples", F.size("samples").cast("int"))
