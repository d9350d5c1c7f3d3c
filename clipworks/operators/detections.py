"""Post-processing of live detections: smoothing over the last decisions, episodes of one sound, and the latest per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.operators.runs import run_starts


BLOCK = 4096


def _last(values, n: int):
    """The last ``n`` elements of an array (all of it when shorter)."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def smoothed(detections: DataFrame, last: int = 5, block: int = BLOCK) -> DataFrame:
    """Per device, over each detection and up to ``last - 1`` earlier ones (by window start):
    majority class (ties to the class of the latest tied row), mean confidence, frame size.

    No window spans a whole device.  Detections are cut into blocks of ``block`` window
    numbers; inside a block a bounded window gives each row its own block's part of the
    frame, and the earlier part comes from the last ``last - 1`` detections of the preceding
    blocks: a per-block tail table (at most ``last - 1`` entries per block) over which the
    device-wide window runs, ``block`` times smaller than the detections.
    """
    entry = F.struct("window_start", "window_no", "sound_class", "confidence")
    base = detections.select("device_id", "window_no", entry.alias("_e"), F.floor(F.col("window_no") / block).alias("_b"))
    in_block = Window.partitionBy("device_id", "_b").orderBy("_e").rowsBetween(-(last - 1), 0)
    own = base.withColumn("_own", F.collect_list("_e").over(in_block))
    tails = base.groupBy("device_id", "_b").agg(_last(F.array_sort(F.collect_list("_e")), last - 1).alias("_tail"))
    earlier = Window.partitionBy("device_id").orderBy("_b").rowsBetween(-(last - 1), -1)
    halos = tails.select("device_id", "_b", _last(F.flatten(F.collect_list("_tail").over(earlier)), last - 1).alias("_halo"))
    framed = own.join(halos, ["device_id", "_b"], "left").select(
        "device_id", "window_no", _last(F.concat(F.coalesce("_halo", F.array().cast(own.schema["_own"].dataType)), "_own"), last).alias("_f")
    )
    votes = F.transform(
        "_f",
        lambda x: F.struct(
            F.size(F.filter("_f", lambda y: y["sound_class"] == x["sound_class"])).alias("n"),
            x["window_start"].alias("t"),
            x["window_no"].alias("k"),
            x["sound_class"].alias("c"),
        ),
    )
    total = F.aggregate("_f", F.lit(0.0).cast("double"), lambda a, x: a + x["confidence"].cast("double"))
    return framed.select(
        "device_id",
        "window_no",
        F.array_max(votes)["c"].alias("smoothed_class"),
        (total / F.size("_f")).alias("smoothed_confidence"),
        F.size("_f").cast("int").alias("frame_size"),
    )


def episodes(decisions: DataFrame, seconds: float = 3.0) -> DataFrame:
    """Longest runs of a device's smoothed decisions with consecutive window numbers and one class.

    ``decisions`` holds ``device_id, window_no, window_start, smoothed_class, smoothed_confidence``, each window once; it is read three times.  An
    episode's confidence is the largest of its decisions, and it ends ``seconds`` after the start of its last window.
    """
    runs = run_starts(decisions, ["device_id", "smoothed_class"], "window_no")
    return runs.groupBy("device_id", F.col("run_start").alias("first_window"), F.col("smoothed_class").alias("sound_class")).agg(
        F.max("window_no").alias("last_window"),
        F.min_by("window_start", "window_no").alias("started"),
        (F.max_by("window_start", "window_no") + F.expr(f"INTERVAL {round(seconds * 1_000_000)} MICROSECONDS")).alias("ended"),
        F.max("smoothed_confidence").alias("confidence"),
    ).select("device_id", "first_window", "last_window", "started", "ended", "sound_class", "confidence")


def latest(detections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent detections of each device (rank 1 = latest), all columns kept.

    ``row_number() <= k`` lets Spark cut each device to ``k`` rows per task before the shuffle.
    """
    w = Window.partitionBy("device_id").orderBy(F.desc("window_start"), F.desc("window_no"))
    return detections.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
