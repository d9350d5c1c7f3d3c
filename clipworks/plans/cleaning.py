"""Cleaning jobs: decode check, clip quality, the cleaned clip table and its retention report.

The decoded waveforms (``clip_waves``) are read once per job; every check is a column over
that one scan.  ``*_SQL`` constants state the results in plain SQL for the DuckDB checks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clipworks.operators import corpus as corpus_ops
from clipworks.operators import quality as ops
from clipworks.operators.quality import QualityLimits
from clipworks.plans.corpus import _EXPECTED, _TARGET_ROWS
from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage
from clipworks.sources.sinks import require_rows
from clipworks.sources.versions import replace_table


class CleaningInputs:
    """The target rows, listing and waveforms of one data folder, and the checks built on them."""

    def __init__(self, spark: SparkSession, data_dir: str, limits: QualityLimits = QualityLimits()):
        c = Corpus(spark, data_dir)
        self.corpus = c
        self.limits = limits
        self.rows = corpus_ops.target_rows(c.clip_meta, c.target_classes)

    @cached_property
    def facts(self) -> DataFrame:
        """Per-clip decode status and loudness from one waveform scan, materialised once for all checks."""
        return cut_lineage(ops.wave_facts(self.corpus.clip_waves, self.limits))

    def validation(self) -> DataFrame:
        return ops.decode_validation(self.rows, self.corpus.clip_files, self.facts)

    def quality(self) -> DataFrame:
        return ops.clip_quality(self.rows, self.validation(), self.facts, self.limits)

    def cleaned(self) -> DataFrame:
        return ops.cleaned_rows(self.rows, self.quality())


def decode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every decoded target clip: valid, or Missing / Error / Corrupted."""
    return CleaningInputs(spark, data_dir).validation()


_CHECKED = f"""
WITH tr AS ({_TARGET_ROWS}),
hf AS (SELECT slice_file_name, bool_or(EXISTS (SELECT 1 FROM clip_files f WHERE f.path = {_EXPECTED})) AS has_file
       FROM tr GROUP BY slice_file_name),
dv AS (SELECT w.clip_id,
              CASE WHEN NOT hf.has_file THEN 'Missing'
                   WHEN w.error IS NOT NULL OR w.samples IS NULL THEN 'Error'
                   WHEN len(w.samples) = 0 THEN 'Corrupted' END AS reason,
              w.error
       FROM hf JOIN clip_waves w ON w.clip_id = hf.slice_file_name)
"""

DECODE_VALIDATION_SQL = f"""{_CHECKED}
SELECT clip_id, reason IS NULL AS valid, reason, CASE WHEN reason = 'Error' THEN error END AS detail FROM dv
"""


def invalid_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked target clips per decode outcome, with the failure total."""
    return ops.invalid_reason_counts(decode_validation(spark, data_dir))


INVALID_REASON_COUNTS_SQL = f"""{_CHECKED}
SELECT COALESCE(reason, 'Valid') AS outcome, count(*) AS n,
       CAST(sum(count(*) FILTER (WHERE reason IS NOT NULL)) OVER () AS BIGINT) AS n_failed
FROM dv GROUP BY 1
"""


def clip_quality(spark: SparkSession, data_dir: str, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Duration, energy, peak, silent share and pass flags of every valid decoded target clip."""
    return CleaningInputs(spark, data_dir, limits).quality()


_QUALITY = f"""{_CHECKED},
pk AS (SELECT clip_id, sample_rate, samples, CAST(list_max(list_transform(samples, lambda x: abs(x))) AS DOUBLE) AS peak
       FROM clip_waves WHERE len(samples) > 0),
lv AS (SELECT clip_id, CAST(len(samples) AS DOUBLE) / sample_rate AS duration,
              sqrt(list_sum(list_transform(samples, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) / len(samples)) AS rms_energy,
              peak,
              CAST(len(list_filter(samples, lambda x: abs(x) < CAST(0.01 * peak AS FLOAT))) AS DOUBLE) / len(samples) AS silence_ratio
       FROM pk),
cl AS (SELECT slice_file_name, min(class) AS class FROM tr GROUP BY slice_file_name),
q AS (SELECT lv.clip_id, cl.class, duration, rms_energy, peak, silence_ratio,
             duration BETWEEN 0.5 AND 10.0 AS duration_ok, rms_energy >= 0.001 AS energy_ok,
             silence_ratio <= 0.9 AS silence_ok
      FROM lv JOIN cl ON cl.slice_file_name = lv.clip_id
      WHERE lv.clip_id IN (SELECT clip_id FROM dv WHERE reason IS NULL))
"""

CLIP_QUALITY_SQL = f"""{_QUALITY}
SELECT *, duration_ok AND energy_ok AND silence_ok AS quality_ok FROM q
"""


def quality_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of quality failures and passes over the analysed clips."""
    return ops.quality_issue_counts(clip_quality(spark, data_dir))


QUALITY_ISSUE_COUNTS_SQL = f"""{_QUALITY}
SELECT count(*) AS analysed, count(*) FILTER (WHERE NOT duration_ok) AS duration_fail,
       count(*) FILTER (WHERE NOT energy_ok) AS energy_fail, count(*) FILTER (WHERE NOT silence_ok) AS silence_fail,
       count(*) FILTER (WHERE duration_ok AND energy_ok AND silence_ok) AS passed,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE duration_ok AND energy_ok AND silence_ok) / count(*) END AS pass_pct
FROM q
"""


def clean_clips_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """The cleaning job: target rows whose clip passed the decode and quality checks.

    With ``output_dir`` it replaces the cleaned clip table there, the
    decode failures, the quality table and the retention report, and returns the cleaned table
    as written.  When no clip passes it stops with an error, before any write.
    """
    inputs = CleaningInputs(spark, data_dir, limits)
    quality = cut_lineage(inputs.quality())
    cleaned = ops.cleaned_rows(inputs.rows, quality)
    require_rows(cleaned, "clean_clips_job")
    if output_dir is None:
        return cleaned
    base = output_dir.rstrip("/")
    replace_table(quality, f"{base}/clip_quality")
    replace_table(ops.failures(inputs.validation()), f"{base}/decode_failures")
    written = replace_table(cleaned, f"{base}/cleaned_clips")
    replace_table(ops.retention_by_class(inputs.rows, written), f"{base}/retention_by_class")
    return written


CLEAN_CLIPS_JOB_SQL = f"""{_QUALITY}
SELECT slice_file_name, fsID, start, "end", salience, fold, classID, class, target_class_id FROM tr
WHERE slice_file_name IN (SELECT clip_id FROM q WHERE duration_ok AND energy_ok AND silence_ok)
"""


def retention_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows per class before and after cleaning, with the overall row."""
    inputs = CleaningInputs(spark, data_dir)
    return ops.retention_by_class(inputs.rows, inputs.cleaned())


RETENTION_BY_CLASS_SQL = f"""{_QUALITY},
ok AS (SELECT clip_id FROM q WHERE duration_ok AND energy_ok AND silence_ok),
b AS (SELECT class, slice_file_name IN (SELECT clip_id FROM ok) AS kept FROM tr)
SELECT class, grouping(class) = 1 AS is_total, count(*) AS before, count(*) FILTER (WHERE kept) AS after,
       count(*) - count(*) FILTER (WHERE kept) AS removed,
       100.0 * count(*) FILTER (WHERE kept) / count(*) AS kept_pct
FROM b GROUP BY ROLLUP (class)
"""


def fold_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold of the target corpus: clips, files found, decoded, failed and passed."""
    inputs = CleaningInputs(spark, data_dir)
    c = inputs.corpus
    return ops.fold_health(inputs.rows, c.clip_files, inputs.facts, inputs.quality())


FOLD_HEALTH_SQL = f"""{_QUALITY},
k AS (SELECT DISTINCT slice_file_name, fold FROM tr WHERE fold IS NOT NULL),
j AS (SELECT k.fold,
             EXISTS (SELECT 1 FROM clip_files f WHERE f.path = {_EXPECTED}) AS with_file,
             w.samples IS NOT NULL AND len(w.samples) > 0 AS dec,
             w.clip_id IS NOT NULL AND (w.error IS NOT NULL OR w.samples IS NULL OR len(w.samples) = 0) AS fail,
             k.slice_file_name IN (SELECT clip_id FROM q WHERE duration_ok AND energy_ok AND silence_ok) AS pass
      FROM k LEFT JOIN clip_waves w ON w.clip_id = k.slice_file_name)
SELECT fold, count(*) AS clips, count(*) FILTER (WHERE with_file) AS with_file,
       count(*) FILTER (WHERE with_file AND dec) AS decoded, count(*) FILTER (WHERE with_file AND fail) AS failed,
       count(*) FILTER (WHERE with_file AND dec AND pass) AS passed
FROM j GROUP BY fold
"""


def silence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loudness, peak and silence flag of every non-empty decoded clip."""
    return ops.silence_flags(Corpus(spark, data_dir).clip_waves)


SILENCE_FLAGS_SQL = """
WITH l AS (SELECT clip_id,
                  sqrt(list_sum(list_transform(samples, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) / len(samples)) AS rms,
                  CAST(list_max(list_transform(samples, lambda x: abs(x))) AS DOUBLE) AS peak
           FROM clip_waves WHERE len(samples) > 0)
SELECT clip_id, rms, peak, rms < 0.005 AND peak < 0.02 AS is_silent FROM l
"""


def fixed_length_clips(spark: SparkSession, data_dir: str, seconds: float = 3.0) -> DataFrame:
    """Every decoded clip cut or zero padded to ``seconds`` at its own rate."""
    return ops.fixed_length_clips(Corpus(spark, data_dir).clip_waves, seconds)


FIXED_LENGTH_CLIPS_SQL = """
WITH b AS (SELECT clip_id, sample_rate, samples, CAST(floor(3.0 * sample_rate) AS INTEGER) AS l,
                  CAST(list_max(list_transform(samples, lambda x: abs(x))) AS DOUBLE) AS pk
           FROM clip_waves WHERE samples IS NOT NULL),
n AS (SELECT *, CASE WHEN pk > 1.0 THEN list_transform(samples, lambda x: CAST(x / pk AS FLOAT)) ELSE samples END AS s FROM b)
SELECT clip_id, sample_rate,
       CASE WHEN len(s) >= l THEN s[1:l] ELSE list_concat(s, list_resize(CAST([] AS FLOAT[]), l - len(s), CAST(0 AS FLOAT))) END AS samples,
       CAST(len(samples) AS INTEGER) AS n_orig, len(samples) < l AS padded, len(samples) > l AS cut
FROM n
"""


def resample_clips(spark: SparkSession, data_dir: str, rate: int = 16000, seconds: float | None = None) -> DataFrame:
    """Every decoded clip converted to a common rate (16 kHz, the embedding network's input rate).

    Chain with :func:`clipworks.operators.quality.fixed_length_clips` for fixed 3-second
    inputs; ``seconds`` converts only each clip's head.
    """
    return ops.resampled_clips(Corpus(spark, data_dir).clip_waves, rate, seconds)


def sample_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std, max, min and median of each non-empty decoded clip."""
    return ops.sample_statistics(Corpus(spark, data_dir).clip_waves)


SAMPLE_STATISTICS_SQL = """
SELECT clip_id, list_avg(list_transform(samples, lambda x: CAST(x AS DOUBLE))) AS mean,
       list_stddev_pop(list_transform(samples, lambda x: CAST(x AS DOUBLE))) AS std,
       CAST(list_max(samples) AS DOUBLE) AS max, CAST(list_min(samples) AS DOUBLE) AS min,
       list_median(list_transform(samples, lambda x: CAST(x AS DOUBLE))) AS median
FROM clip_waves WHERE len(samples) > 0
"""
