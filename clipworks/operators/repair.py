"""Winning back clips whose metadata rows are incomplete, mistyped or name the wrong fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The corpus class that no detector is trained for; with the target classes it makes up the corpus' numbering.
UNUSED_CLASS = "gun_shot"
_UNREADABLE = -(2**63)


def numbered_classes(targets: DataFrame) -> DataFrame:
    """``class, number, wanted``: all corpus classes, numbered from 0 by name."""
    names = targets.select("class", F.lit(True).alias("wanted")).unionByName(targets.sparkSession.range(1).select(F.lit(UNUSED_CLASS).alias("class"), F.lit(False).alias("wanted")))
    names = names.groupBy("class").agg(F.max("wanted").alias("wanted"))
    return names.select("class", (F.row_number().over(Window.orderBy("class")) - 1).cast("long").alias("number"), "wanted")


def _agreed(*evidence: Column) -> Column:
    """The one number that all evidence of a group gives; null if there is none or it differs."""
    nothing = F.lit(None).cast("long")
    lowest, highest = F.min(F.least(*evidence, nothing)), F.max(F.greatest(*evidence, nothing))
    return F.when((lowest == highest) & (lowest != _UNREADABLE), lowest)


def repaired_metadata(meta: DataFrame, files: DataFrame, targets: DataFrame, usable_before: DataFrame) -> DataFrame:
    """One row per clip name with the recording, class and file that all its rows and its own name agree on.

    Names read ``<recording>-<class number>-...``.  A file is looked for in every fold: first in those that the rows name, then from the lowest.
    ``usable_before`` holds the names (``slice_file_name``) that need no repair.
    """

    def named(place: int) -> Column:
        digits = F.regexp_extract("slice_file_name", "^([0-9]+)-([0-9]+)-", place)
        return F.when(digits != "", F.coalesce(digits.try_cast("long"), F.lit(_UNREADABLE)))

    classes = F.broadcast(numbered_classes(targets))
    clips = meta.join(classes.select("class", "number"), "class", "left").groupBy("slice_file_name").agg(
        _agreed(F.col("fsID"), named(1)).alias("fsID"), _agreed(F.col("classID").cast("long"), F.col("number"), named(2)).alias("number"), F.collect_set("fold").alias("folds")
    )
    where = "(?s)^audio/fold(0|-?[1-9][0-9]*)/(.*)$"
    lying = files.where(F.col("path").rlike(where)).select(
        F.regexp_extract("path", where, 2).alias("slice_file_name"), F.regexp_extract("path", where, 1).try_cast("long").alias("in_fold"), "path"
    )
    place = F.struct(~F.array_contains("folds", F.col("in_fold")), "in_fold", "path")
    found = clips.join(lying.where("in_fold IS NOT NULL"), "slice_file_name", "left").groupBy("slice_file_name", "fsID", "number").agg(
        F.min(F.when(F.col("path").isNotNull(), place))["path"].alias("path")
    )
    before = usable_before.select("slice_file_name", F.lit(True).alias("was_usable")).distinct()
    return found.join(classes, "number", "left").join(before, "slice_file_name", "left").select(
        "slice_file_name", "fsID", F.when(F.col("class").isNotNull(), F.col("number")).cast("int").alias("classID"), "class", "path",
        (F.col("path").isNotNull() & F.coalesce("wanted", F.lit(False))).alias("usable"), F.coalesce("was_usable", F.lit(False)).alias("was_usable"),
    )


def unusable(repaired: DataFrame) -> DataFrame:
    """The clips that stay lost, with the reason."""
    reasons = F.concat_ws(
        ", ", F.when(F.col("class").isNull(), "no class that all evidence agrees on"), F.when(F.col("class") == UNUSED_CLASS, "not a target class"), F.when(F.col("path").isNull(), "no file")
    )
    return repaired.where(~F.col("usable")).select("slice_file_name", "class", "path", reasons.alias("reason"))
