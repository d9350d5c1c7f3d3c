"""Corpus jobs: check, filter and profile the clip metadata against the folder listing.

Every job takes ``(spark, data_dir)`` (a folder holding the corpus tables) and returns a
DataFrame.  Jobs that persist a table take an ``output_dir``.  The ``*_SQL`` constants state each result in plain SQL over the same
tables (as views named like the tables); the test-suite runs them in DuckDB to check the
Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import corpus as ops
from clipworks.operators import repair
from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage
from clipworks.sources.sinks import require_rows, write_table
from clipworks.sources.versions import replace_table

# Target rows: metadata rows whose class equals a target class exactly.
_TARGET_ROWS = "SELECT m.*, t.target_class_id FROM clip_meta m JOIN target_classes t ON m.class = t.class"


def filter_target_clips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep metadata rows of the target classes with their numeric id; with ``output_dir`` they replace the ``filtered_clips`` table there.

    Stops with :class:`~clipworks.sources.sinks.EmptyResultError`, before any write, when no row is kept.
    """
    c = Corpus(spark, data_dir)
    kept = ops.target_rows(c.clip_meta, c.target_classes)
    require_rows(kept, "filter_target_clips")
    if output_dir is None:
        return kept
    return replace_table(kept, f"{output_dir.rstrip('/')}/filtered_clips")


FILTER_TARGET_CLIPS_SQL = f"""
SELECT slice_file_name, fsID, start, "end", salience, fold, classID, class, target_class_id
FROM ({_TARGET_ROWS})
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows per class with share of all target rows and adequacy band, by class name."""
    c = Corpus(spark, data_dir)
    return ops.class_distribution(ops.target_rows(c.clip_meta, c.target_classes))


CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT class, count(*) AS n FROM ({_TARGET_ROWS}) GROUP BY class)
SELECT class, n, CAST(100 * n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS pct,
       CASE WHEN n >= 100 THEN 'Good' WHEN n >= 50 THEN 'Limited' ELSE 'Poor' END AS adequacy
FROM c ORDER BY class
"""


def class_distribution_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of every raw class text, largest first."""
    return ops.class_distribution_by_count(Corpus(spark, data_dir).clip_meta)


CLASS_DISTRIBUTION_BY_COUNT_SQL = """
WITH c AS (SELECT class, count(*) AS n FROM clip_meta WHERE class IS NOT NULL GROUP BY class)
SELECT class, n, CAST(100 * n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, class) AS INTEGER) AS rank
FROM c ORDER BY rank
"""


def fold_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows per fold 1..10 (zero when absent) plus any other fold value seen."""
    c = Corpus(spark, data_dir)
    return ops.fold_distribution(ops.target_rows(c.clip_meta, c.target_classes))


FOLD_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT fold, count(*) AS n FROM ({_TARGET_ROWS}) GROUP BY fold),
e AS (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 11))
SELECT e.fold, COALESCE(c.n, 0) AS n, true AS expected FROM e LEFT JOIN c ON c.fold = e.fold
UNION ALL
SELECT fold, n, false FROM c WHERE fold IS NULL OR fold NOT BETWEEN 1 AND 10
"""


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the raw metadata."""
    return ops.corpus_overview(Corpus(spark, data_dir).clip_meta)


CORPUS_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT slice_file_name) AS n_clips,
       count(DISTINCT class) AS n_classes, list_sort(list_distinct(list(class))) AS classes,
       count(DISTINCT fold) AS n_folds, list_sort(list_distinct(list(fold))) AS folds
FROM clip_meta
"""


def class_fold_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, per-fold and total counts of target rows in one result."""
    c = Corpus(spark, data_dir)
    return ops.class_fold_grouping_sets(ops.target_rows(c.clip_meta, c.target_classes))


CLASS_FOLD_GROUPING_SETS_SQL = f"""
SELECT CASE grouping(class, fold) WHEN 1 THEN 'class' WHEN 2 THEN 'fold' ELSE 'total' END AS level,
       class, fold, count(*) AS n
FROM ({_TARGET_ROWS}) GROUP BY GROUPING SETS ((class), (fold), ())
"""


def target_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metadata row with its target class id (null for non-targets)."""
    c = Corpus(spark, data_dir)
    return ops.attach_target_ids(c.clip_meta, c.target_classes)


TARGET_CLASS_IDS_SQL = """
SELECT m.slice_file_name, m.class, t.target_class_id
FROM clip_meta m LEFT JOIN target_classes t ON m.class = t.class
"""


def missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target classes with no metadata row."""
    c = Corpus(spark, data_dir)
    return ops.missing_targets(c.target_classes, ops.target_rows(c.clip_meta, c.target_classes))


MISSING_TARGETS_SQL = """
SELECT class, target_class_id FROM target_classes t
WHERE NOT EXISTS (SELECT 1 FROM clip_meta m WHERE m.class = t.class)
"""


def present_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target classes found in the metadata with their row counts."""
    c = Corpus(spark, data_dir)
    return ops.present_targets(ops.target_rows(c.clip_meta, c.target_classes))


PRESENT_TARGETS_SQL = f"""
SELECT class, target_class_id, count(*) AS n, true AS any_present
FROM ({_TARGET_ROWS}) GROUP BY class, target_class_id
"""


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and upper-case forms of each target class name."""
    from clipworks.functions.columns import display_name

    targets = Corpus(spark, data_dir).target_classes
    return targets.select("class", display_name("class").alias("display"), F.upper("class").alias("upper"))


DISPLAY_NAMES_SQL = """
SELECT class,
       array_to_string(list_transform(string_split(replace(class, '_', ' '), ' '),
           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS display,
       upper(class) AS upper
FROM target_classes
"""


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based label index per target class, alphabetical."""
    return ops.label_encoding(Corpus(spark, data_dir).target_classes)


LABEL_ENCODING_SQL = """
SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS label_index FROM target_classes
"""


def existing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target clips whose file exists at their expected path."""
    c = Corpus(spark, data_dir)
    return ops.existing_files(ops.target_rows(c.clip_meta, c.target_classes), c.clip_files)


_EXPECTED = "'audio/fold' || CAST(fold AS VARCHAR) || '/' || slice_file_name"

EXISTING_FILES_SQL = f"""
WITH k AS (SELECT DISTINCT slice_file_name, fold FROM ({_TARGET_ROWS}))
SELECT k.slice_file_name, k.fold, f.path, f.length
FROM k JOIN clip_files f ON f.path = {_EXPECTED}
"""


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target clips with no file at their expected path, as an error table with the total."""
    c = Corpus(spark, data_dir)
    return ops.missing_files(ops.target_rows(c.clip_meta, c.target_classes), c.clip_files)


MISSING_FILES_SQL = f"""
WITH k AS (SELECT DISTINCT slice_file_name, fold FROM ({_TARGET_ROWS})),
m AS (SELECT slice_file_name, fold, 'Missing' AS reason, {_EXPECTED} AS detail FROM k
      WHERE fold IS NULL OR {_EXPECTED} NOT IN (SELECT path FROM clip_files))
SELECT *, count(*) OVER () AS n_missing FROM m
"""


def missing_files_preview(spark: SparkSession, data_dir: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The first ``k`` missing clips by name, and how many more there are."""
    return ops.preview(missing_files(spark, data_dir), "slice_file_name", k)


def file_counts_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio files and bytes per fold folder 1..10."""
    return ops.file_counts_by_fold(Corpus(spark, data_dir).clip_files)


_WAV_FOLD = r"CASE WHEN regexp_full_match(path, 'audio/fold(10|[1-9])/[^/]*\.wav') THEN CAST(regexp_extract(path, 'audio/fold(10|[1-9])/', 1) AS INTEGER) END"

FILE_COUNTS_BY_FOLD_SQL = f"""
WITH w AS (SELECT {_WAV_FOLD} AS fold, length FROM clip_files),
c AS (SELECT fold, count(*) AS n_files, sum(length) AS bytes FROM w WHERE fold IS NOT NULL GROUP BY fold)
SELECT CAST(e.range AS INTEGER) AS fold, COALESCE(c.n_files, 0) AS n_files,
       CAST(COALESCE(c.bytes, 0) AS BIGINT) AS bytes, COALESCE(c.n_files, 0) > 0 AS present
FROM range(1, 11) e LEFT JOIN c ON c.fold = e.range ORDER BY 1
"""


def corpus_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row verdict: folds with audio, audio files, target classes present and missing, validity."""
    c = Corpus(spark, data_dir)
    return ops.corpus_check(c.clip_files, c.clip_meta, c.target_classes)


CORPUS_CHECK_SQL = f"""
WITH w AS (SELECT {_WAV_FOLD} AS fold FROM clip_files),
f AS (SELECT CAST(count(DISTINCT fold) AS INTEGER) AS folds_found, count(fold) AS wav_files FROM w),
t AS (SELECT CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clip_meta m WHERE m.class = tc.class)) AS INTEGER) AS targets_present,
             CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clip_meta m WHERE m.class = tc.class)) AS INTEGER) AS targets_missing
      FROM target_classes tc)
SELECT folds_found, wav_files, targets_present, targets_missing, targets_present > 0 AS valid FROM f, t
"""


def class_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` distinct target rows per class."""
    c = Corpus(spark, data_dir)
    return ops.class_sample(ops.target_rows(c.clip_meta, c.target_classes), n, seed)


def accessibility_rollup(spark: SparkSession, data_dir: str, warn_below: float = 95.0) -> DataFrame:
    """File accessibility of all distinct target rows, per class and overall."""
    c = Corpus(spark, data_dir)
    rows = ops.target_rows(c.clip_meta, c.target_classes).drop("target_class_id").distinct()
    return ops.accessibility_rollup(ops.file_found(rows, c.clip_files), warn_below)


ACCESSIBILITY_ROLLUP_SQL = f"""
WITH r AS (SELECT DISTINCT slice_file_name, fsID, start, "end", salience, fold, classID, class FROM ({_TARGET_ROWS})),
f AS (SELECT r.class, EXISTS (SELECT 1 FROM clip_files cf WHERE cf.path = {_EXPECTED}) AS found FROM r),
g AS (SELECT class, grouping(class) = 1 AS is_total, count(*) AS checked, count(*) FILTER (WHERE found) AS found
      FROM f GROUP BY ROLLUP (class))
SELECT class, is_total, checked, found,
       CASE WHEN checked = 0 THEN 0.0 ELSE CAST(100 * found AS DOUBLE) / checked END AS rate,
       (CASE WHEN checked = 0 THEN 0.0 ELSE CAST(100 * found AS DOUBLE) / checked END) < 95 AS warning
FROM g
"""


def explore_corpus(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Profile of the target corpus: per class counts, share, adequacy and a sampled file check.

    With ``output_dir`` the fold distribution and the overall accessibility row (with its
    low-rate warning) are written beside the profile.
    """
    c = Corpus(spark, data_dir)
    rows = ops.target_rows(c.clip_meta, c.target_classes)
    profile = ops.class_distribution(rows)
    sampled = ops.file_found(ops.sample_per_class(rows, n, seed), c.clip_files)
    access = ops.accessibility_rollup(sampled)
    per_class = access.where(~F.col("is_total")).select(
        "class", "checked", "found", F.col("rate").alias("access_rate")
    )
    result = profile.join(per_class, "class", "left").select(
        "class", "n", "pct", "adequacy", "checked", "found", "access_rate"
    ).orderBy("class")
    if output_dir is not None:
        base = output_dir.rstrip("/")
        write_table(result, f"{base}/class_profile")
        write_table(ops.fold_distribution(rows), f"{base}/fold_distribution")
        write_table(access.where(F.col("is_total")), f"{base}/accessibility_total")
    return result


def metadata_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: one row per stored metadata row and rule it breaks."""
    c = Corpus(spark, data_dir)
    return ops.metadata_issues(c.clip_meta, c.target_classes)


METADATA_ISSUES_SQL = """
WITH m AS (SELECT *, row_number() OVER () AS pos FROM clip_meta),
j AS (SELECT m.*, t.class IS NOT NULL AS is_target FROM m LEFT JOIN target_classes t ON m.class = t.class),
d AS (SELECT slice_file_name, row_number() OVER (
          PARTITION BY slice_file_name, fsID, start, "end", salience, fold, classID, class ORDER BY pos) AS k FROM m)
SELECT slice_file_name, 'null_class' AS issue, CAST(NULL AS VARCHAR) AS value FROM j WHERE class IS NULL
UNION ALL SELECT slice_file_name, 'unknown_class', class FROM j WHERE class IS NOT NULL AND NOT is_target
UNION ALL SELECT slice_file_name, 'null_fold', NULL FROM j WHERE fold IS NULL
UNION ALL SELECT slice_file_name, 'bad_fold', CAST(fold AS VARCHAR) FROM j WHERE fold NOT BETWEEN 1 AND 10
UNION ALL SELECT slice_file_name, 'null_time', NULL FROM j WHERE start IS NULL OR "end" IS NULL
UNION ALL SELECT slice_file_name, 'end_before_start', CAST("end" AS VARCHAR) FROM j WHERE "end" < start
UNION ALL SELECT slice_file_name, 'repeated', slice_file_name FROM d WHERE k > 1
"""


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows that break no rule except being of a non-target class (first copy of repeats)."""
    c = Corpus(spark, data_dir)
    return ops.clean_metadata(c.clip_meta, c.target_classes)


def recordings_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source recordings whose clips sit in more than one fold."""
    return ops.recordings_across_folds(Corpus(spark, data_dir).clip_meta)


RECORDINGS_ACROSS_FOLDS_SQL = """
SELECT fsID, count(DISTINCT fold) AS n_folds, list_sort(list_distinct(list(fold))) AS folds,
       count(DISTINCT slice_file_name) AS n_clips
FROM clip_meta WHERE fsID IS NOT NULL AND fold IS NOT NULL
GROUP BY fsID HAVING count(DISTINCT fold) >= 2
"""


def repair_metadata(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every clip name with the class, recording and file that can be made out for it, and whether that makes it usable.

    With ``output_dir`` the clips that stay unusable are written with the reason.
    """
    c = Corpus(spark, data_dir)
    result = repair.repaired_metadata(c.clip_meta, c.clip_files, c.target_classes, existing_files(spark, data_dir))
    if output_dir is not None:
        result = cut_lineage(result)
        replace_table(repair.unusable(result), f"{output_dir.rstrip('/')}/unusable_clips")
    return result


REPAIR_METADATA_SQL = f"""
WITH corpus AS (
  SELECT class, row_number() OVER (ORDER BY class) - 1 AS number FROM (SELECT class FROM target_classes UNION SELECT '{repair.UNUSED_CLASS}')
), evidence AS (
  SELECT slice_file_name AS name, CAST(classID AS BIGINT) AS number, fsID AS source FROM clip_meta
  UNION ALL SELECT slice_file_name, number, NULL FROM clip_meta JOIN corpus USING (class)
  UNION ALL SELECT slice_file_name, TRY_CAST(regexp_extract(slice_file_name, '^([0-9]+)-([0-9]+)-', 2) AS BIGINT),
                   TRY_CAST(regexp_extract(slice_file_name, '^([0-9]+)-([0-9]+)-', 1) AS BIGINT) FROM clip_meta
), agreed AS (
  SELECT name, CASE WHEN count(DISTINCT number) = 1 THEN min(number) END AS number, CASE WHEN count(DISTINCT source) = 1 THEN min(source) END AS source
  FROM evidence GROUP BY name
), files AS (
  SELECT path, TRY_CAST(regexp_extract(path, '^audio/fold(-?[0-9]+)/', 1) AS BIGINT) AS n FROM clip_files
), located AS (
  SELECT DISTINCT ON (name) name, path FROM agreed JOIN files ON path = 'audio/fold' || n || '/' || name
  ORDER BY name, (name, n) IN (SELECT (slice_file_name, fold) FROM clip_meta WHERE fold IS NOT NULL) DESC, n
)
SELECT name AS slice_file_name, source AS "fsID", CAST(c.number AS INTEGER) AS "classID", c.class, l.path,
       l.path IS NOT NULL AND coalesce(c.class IN (SELECT class FROM target_classes), false) AS usable,
       name IN (SELECT slice_file_name FROM ({EXISTING_FILES_SQL})) AS was_usable
FROM agreed a LEFT JOIN corpus c USING (number) LEFT JOIN located l USING (name)
"""
