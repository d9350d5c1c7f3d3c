"""Corpus profiling and file checks over clip metadata.

Inputs are the metadata rows (``clip_meta`` schema), the target-class dimension and the
folder listing.  The dimension is joined by exact class text; Catalyst broadcasts it by
its (file-size) statistics and falls back to a shuffle join if it ever grows.  Per-class
and per-fold results are one grouped aggregate each, never one scan per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions.columns import adequacy, expected_path, pct, row_hash, wav_fold
from clipworks.schemas import CLIP_META_COLUMNS

EXPECTED_FOLDS = (1, 10)


def target_rows(clips: DataFrame, targets: DataFrame) -> DataFrame:
    """Metadata rows whose class equals a target class exactly, with ``target_class_id``.

    Case, white space and accents distinguish values; a null class matches nothing.
    Repeated stored rows stay repeated.
    """
    return clips.join(targets, "class", "inner").select(*CLIP_META_COLUMNS, "target_class_id")


def attach_target_ids(clips: DataFrame, targets: DataFrame) -> DataFrame:
    """Every metadata row with its target class id, null when the class is not a target."""
    return clips.join(targets, "class", "left").select("slice_file_name", "class", "target_class_id")


def with_share(counts: DataFrame, n: str = "n", name: str = "pct") -> DataFrame:
    """Add ``100 * n / sum(n)`` over the whole (already aggregated, small) table."""
    return counts.withColumn(name, pct(F.col(n), F.sum(n).over(Window.partitionBy())))


def class_distribution(rows: DataFrame, good: int = 100, limited: int = 50) -> DataFrame:
    """Rows per class, their share of all rows and an adequacy band, ordered by class."""
    counts = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_share(counts)
        .withColumn("adequacy", adequacy("n", good, limited))
        .select("class", "n", "pct", "adequacy")
        .orderBy("class")
    )


def class_distribution_by_count(clips: DataFrame) -> DataFrame:
    """Counts and shares of every distinct non-null class text, largest first (rank 1)."""
    counts = clips.where(F.col("class").isNotNull()).groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_share(counts).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("class")))
    )
    return ranked.select("class", "n", "pct", "rank").orderBy("rank")


def fold_distribution(rows: DataFrame, folds: tuple[int, int] = EXPECTED_FOLDS) -> DataFrame:
    """Rows per fold: every expected fold (zero when absent) plus each other fold value seen."""
    spark = rows.sparkSession
    lo, hi = folds
    counts = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"))
    expected = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("fold"))
    return (
        expected.join(counts, "fold", "full_outer")
        .select(
            "fold",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("fold").between(lo, hi), F.lit(False)).alias("expected"),
        )
        .orderBy(F.asc_nulls_last("fold"))
    )


def corpus_overview(clips: DataFrame) -> DataFrame:
    """One row: rows, distinct clips, distinct classes and folds with their sorted lists.

    Only the clip count needs a distinct aggregate; the class and fold sets are small and
    merge map-side, and their sizes give the distinct counts.
    """
    return clips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("slice_file_name").alias("n_clips"),
        F.sort_array(F.collect_set("class")).alias("classes"),
        F.sort_array(F.collect_set("fold")).alias("folds"),
    ).select(
        "n_rows",
        "n_clips",
        F.size("classes").cast("bigint").alias("n_classes"),
        "classes",
        F.size("folds").cast("bigint").alias("n_folds"),
        "folds",
    )


def class_fold_grouping_sets(rows: DataFrame) -> DataFrame:
    """Per-class counts, per-fold counts and the grand total in one grouping-sets aggregate."""
    grouped = rows.groupingSets([["class"], ["fold"], []], "class", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 1, "class").when(F.col("gid") == 2, "fold").otherwise("total")
    return grouped.select(level.alias("level"), "class", "fold", "n")


def present_targets(rows: DataFrame) -> DataFrame:
    """Target classes with at least one row, their row counts, and ``any_present`` (true on every row)."""
    return rows.groupBy("class", "target_class_id").agg(F.count(F.lit(1)).alias("n")).select(
        "class", "target_class_id", "n", F.lit(True).alias("any_present")
    )


def missing_targets(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Target classes that no metadata row carries."""
    present = rows.select("class").distinct()
    return targets.join(present, "class", "left_anti").select("class", "target_class_id")


def label_encoding(targets: DataFrame) -> DataFrame:
    """0-based label index of each target class in ascending byte order of the names."""
    return targets.select(
        "class", (F.row_number().over(Window.orderBy("class")) - 1).cast("int").alias("label_index")
    )


def clip_files_at_expected_path(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct ``(slice_file_name, fold)`` of ``rows`` with the path they should have and, when present, the file."""
    keys = rows.select("slice_file_name", "fold").distinct().withColumn("path", expected_path())
    listing = files.select(F.col("path").alias("file_path"), "length")
    return keys.join(listing, keys["path"] == listing["file_path"], "left")


def existing_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Clips whose file sits at ``audio/fold{fold}/{name}`` in the listing (exact, case-sensitive)."""
    keys = rows.select("slice_file_name", "fold").distinct().withColumn("path", expected_path())
    return keys.join(files.select("path", "length"), "path", "inner").select(
        "slice_file_name", "fold", "path", "length"
    )


def missing_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Clips without a file at their expected path (or without a fold), as an error table.

    ``n_missing`` is the table's row count on every row; it comes from a one-row aggregate
    joined back by a constant key, so no window gathers the table into one task.
    """
    keys = rows.select("slice_file_name", "fold").distinct().withColumn("path", expected_path())
    missing = keys.join(files.select("path"), "path", "left_anti").select(
        "slice_file_name", "fold", F.lit("Missing").alias("reason"), F.col("path").alias("detail")
    )
    return with_total(missing, "n_missing")


def with_total(df: DataFrame, name: str) -> DataFrame:
    """Attach ``count(*)`` of ``df`` as column ``name`` on every row (one-row side, broadcast)."""
    total = df.agg(F.count(F.lit(1)).alias(name)).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def preview(df: DataFrame, order_by: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """First ``k`` rows by ``order_by`` and a one-row count of the rest."""
    head = df.orderBy(order_by).limit(k)
    rest = df.agg(F.greatest(F.count(F.lit(1)) - F.lit(k), F.lit(0)).alias("n_more"))
    return head, rest


def wav_files(files: DataFrame) -> DataFrame:
    """Listing rows that are audio files of an expected fold, with that fold."""
    return files.withColumn("fold", wav_fold()).where(F.col("fold").isNotNull())


def file_counts_by_fold(files: DataFrame, folds: tuple[int, int] = EXPECTED_FOLDS) -> DataFrame:
    """Audio files and bytes per fold folder, every expected fold present (zero when empty)."""
    spark = files.sparkSession
    lo, hi = folds
    counts = wav_files(files).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes")
    )
    expected = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("fold"))
    return (
        expected.join(counts, "fold", "left")
        .select(
            "fold",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
            (F.coalesce("n_files", F.lit(0)) > 0).alias("present"),
        )
        .orderBy("fold")
    )


def corpus_check(files: DataFrame, clips: DataFrame, targets: DataFrame) -> DataFrame:
    """One-row verdict on a corpus: folds holding audio, audio file total, target classes present and missing."""
    file_side = wav_files(files).agg(
        F.size(F.collect_set("fold")).cast("int").alias("folds_found"),
        F.count(F.lit(1)).alias("wav_files"),
    )
    present = clips.select("class").join(targets.select("class"), "class", "left_semi").distinct()
    flagged = targets.select("class").join(present.withColumn("hit", F.lit(1)), "class", "left")
    target_side = flagged.agg(
        F.count("hit").cast("int").alias("targets_present"),
        F.count_if(F.col("hit").isNull()).cast("int").alias("targets_missing"),
    )
    return (
        file_side.withColumn("_k", F.lit(1))
        .join(target_side.withColumn("_k", F.lit(1)), "_k")
        .select(
            "folds_found",
            "wav_files",
            "targets_present",
            "targets_missing",
            (F.col("targets_present") > 0).alias("valid"),
        )
    )


def sample_per_class(rows: DataFrame, n: int = 5, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """A repeatable pseudo-random sample of at most ``n`` rows per class.

    Rows are ranked by a seeded hash of their columns.  ``row_number() <= n`` lets Spark insert
    a per-partition group limit before the shuffle, so a class holding a third of the data
    still ships only ``n`` rows per map task.
    """
    cols = key_cols or CLIP_META_COLUMNS
    order = [row_hash(cols, seed)] + [F.asc_nulls_first(c) for c in cols]
    w = Window.partitionBy("class").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def class_sample(rows: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """At most ``n`` distinct rows per class, the same rows for the same input, ``n`` and ``seed``."""
    return sample_per_class(rows.select(*CLIP_META_COLUMNS).distinct(), n, seed).select(*CLIP_META_COLUMNS)


def file_found(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` plus ``found``: whether the file at the row's expected path is in the listing."""
    listing = files.select(F.col("path").alias("_path")).withColumn("_hit", F.lit(True))
    joined = rows.withColumn("_expected", expected_path()).join(
        listing, F.col("_expected") == F.col("_path"), "left"
    )
    return joined.withColumn("found", F.coalesce("_hit", F.lit(False))).drop("_expected", "_path", "_hit")


def accessibility_rollup(checked: DataFrame, warn_below: float = 95.0) -> DataFrame:
    """Per class and overall: checked rows, rows whose file exists, rate in percent, low-rate warning.

    ``checked`` carries ``class`` and ``found``.  One ``rollup`` gives the class rows and the
    total together; ``grouping_id`` marks the total so a null class cannot be mistaken for it.
    """
    agg = checked.rollup("class").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if("found").alias("found"),
        F.grouping_id().alias("gid"),
    )
    rate = F.coalesce(pct(F.col("found"), F.col("checked")), F.lit(0.0))
    return agg.select(
        "class",
        (F.col("gid") == 1).alias("is_total"),
        "checked",
        "found",
        rate.alias("rate"),
        (rate < warn_below).alias("warning"),
    )


def recordings_across_folds(clips: DataFrame) -> DataFrame:
    """Source recordings with clips in two or more folds (a leak risk for fold-wise evaluation)."""
    agg = (
        clips.where(F.col("fsID").isNotNull() & F.col("fold").isNotNull())
        .groupBy("fsID")
        .agg(F.sort_array(F.collect_set("fold")).alias("folds"), F.countDistinct("slice_file_name").alias("n_clips"))
    )
    return agg.where(F.size("folds") >= 2).select(
        "fsID", F.size("folds").cast("bigint").alias("n_folds"), "folds", "n_clips"
    )


METADATA_ISSUES = (
    "null_class",
    "unknown_class",
    "null_fold",
    "bad_fold",
    "null_time",
    "end_before_start",
    "repeated",
)


def metadata_issues(clips: DataFrame, targets: DataFrame, folds: tuple[int, int] = EXPECTED_FOLDS) -> DataFrame:
    """One row per stored metadata row and each rule it breaks, with the offending value as text.

    Row identity is the scan position (``monotonically_increasing_id``, stable for a given
    input).  Exact repeats are found without a window: the first position of every distinct
    row comes from a grouped ``min`` (merged map-side, so a hot duplicate costs nothing), and
    every other position of it is a repeat via a join on the unique position.
    """
    lo, hi = folds
    rows = _with_position(clips).join(
        targets.select("class").withColumn("_target", F.lit(True)), "class", "left"
    )
    def issue(cond, name, value=None):
        text = F.lit(None).cast("string") if value is None else value.cast("string")
        return F.when(cond, F.struct(F.lit(name).alias("issue"), text.alias("value")))

    checks = F.array(
        issue(F.col("class").isNull(), "null_class"),
        issue(F.col("class").isNotNull() & F.col("_target").isNull(), "unknown_class", F.col("class")),
        issue(F.col("fold").isNull(), "null_fold"),
        issue(~F.col("fold").between(lo, hi), "bad_fold", F.col("fold")),
        issue(F.col("start").isNull() | F.col("end").isNull(), "null_time"),
        issue(F.col("end") < F.col("start"), "end_before_start", F.col("end")),
    )
    rule_rows = rows.select(
        "slice_file_name", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("hit")
    ).select("slice_file_name", F.col("hit.issue").alias("issue"), F.col("hit.value").alias("value"))
    return rule_rows.unionByName(repeated_rows(clips))


def _with_position(clips: DataFrame) -> DataFrame:
    return clips.withColumn("_pos", F.monotonically_increasing_id())


def repeated_rows(clips: DataFrame) -> DataFrame:
    """Every stored copy of a metadata row except one per distinct row, flagged ``repeated``."""
    positioned = _with_position(clips)
    first = positioned.groupBy(*CLIP_META_COLUMNS).agg(F.min("_pos").alias("_pos")).select("_pos")
    return positioned.join(first, "_pos", "left_anti").select(
        "slice_file_name", F.lit("repeated").alias("issue"), F.col("slice_file_name").alias("value")
    )


def clean_metadata(clips: DataFrame, targets: DataFrame, folds: tuple[int, int] = EXPECTED_FOLDS) -> DataFrame:
    """Stored rows with no issue other than a non-target class, unchanged (the first copy of repeats)."""
    lo, hi = folds
    rule_ok = (
        F.col("class").isNotNull()
        & F.col("fold").between(lo, hi)
        & F.col("start").isNotNull()
        & F.col("end").isNotNull()
        & (F.col("end") >= F.col("start"))
    )
    positioned = _with_position(clips)
    first = positioned.groupBy(*CLIP_META_COLUMNS).agg(F.min("_pos").alias("_pos")).select("_pos")
    return positioned.where(rule_ok).join(first, "_pos", "left_semi").select(*CLIP_META_COLUMNS)
