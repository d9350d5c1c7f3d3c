"""Split jobs: the exact stratified split of the cleaned clips, its summaries and class weights.

The split input is the distinct cleaned clip rows.  They are materialised once (a reliable
checkpoint in the shared checkpoint folder) because the split reads them twice: once for the
stratum counts and once to label the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import split as ops
from clipworks.plans.cleaning import _QUALITY, CleaningInputs
from clipworks.schemas import CLIP_META_COLUMNS
from clipworks.session import cut_lineage
from clipworks.sources.versions import replace_table


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42, materialise: bool = True) -> DataFrame:
    """Distinct cleaned clip rows labelled train / validation / test (8 metadata columns + split)."""
    cleaned = CleaningInputs(spark, data_dir).cleaned().select(*CLIP_META_COLUMNS).distinct()
    if materialise:
        cleaned = cut_lineage(cleaned)
    return ops.stratified_split(cleaned, CLIP_META_COLUMNS, seed=seed).select(*CLIP_META_COLUMNS, "split")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """The 70/20/10 split with exact per-(class, fold) quotas.

    With ``output_dir`` the split replaces the one there, partitioned by ``split``,
    together with the split shares and the class-by-split table, and the written
    table is returned, so later jobs prune to the split they read.
    """
    labelled = split_rows(spark, data_dir, seed)
    if output_dir is None:
        return labelled
    base = output_dir.rstrip("/")
    written = replace_table(labelled, f"{base}/splits", partition_by=["split"]).select(*CLIP_META_COLUMNS, "split")
    replace_table(ops.split_shares(written), f"{base}/split_shares")
    replace_table(ops.class_by_split(written), f"{base}/class_by_split")
    return written


# Quota arithmetic of the split, stated over the cleaned rows: per stratum c rows, q1 held
# out, q2 of those in test.
_QUOTAS = f"""{_QUALITY},
cleaned AS (SELECT DISTINCT slice_file_name, fsID, start, "end", salience, fold, classID, class FROM tr
            WHERE slice_file_name IN (SELECT clip_id FROM q WHERE duration_ok AND energy_ok AND silence_ok)),
st AS (SELECT class, fold, count(*) AS c FROM cleaned GROUP BY class, fold),
a1 AS (SELECT *, sum(c) OVER () AS n_all, (3 * sum(c) OVER () + 9) // 10 AS sel FROM st),
b1 AS (SELECT *, (c * sel) // n_all AS fq, (c * sel) % n_all AS rem FROM a1),
c1 AS (SELECT *, sel - sum(fq) OVER () AS left_over,
              row_number() OVER (ORDER BY least(c, 2) DESC, rem DESC, class, fold NULLS FIRST) AS rk FROM b1),
s1 AS (SELECT class, fold, c, fq + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS q1 FROM c1),
a2 AS (SELECT *, sum(q1) OVER () AS n_all, (sum(q1) OVER () + 2) // 3 AS sel FROM s1),
b2 AS (SELECT *, (q1 * sel) // n_all AS fq, (q1 * sel) % n_all AS rem FROM a2),
c2 AS (SELECT *, sel - sum(fq) OVER () AS left_over,
              row_number() OVER (ORDER BY least(q1, 2) DESC, rem DESC, class, fold NULLS FIRST) AS rk FROM b2),
quota AS (SELECT class, fold, c, q1, fq + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS q2 FROM c2)
"""


def split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of the total for each split."""
    return ops.split_shares(split_rows(spark, data_dir))


SPLIT_SHARES_SQL = f"""{_QUOTAS},
t AS (SELECT sum(c - q1) AS train, sum(q1 - q2) AS validation, sum(q2) AS test, sum(c) AS total FROM quota)
SELECT 'train' AS split, CAST(train AS BIGINT) AS n, 100.0 * train / total AS pct FROM t
UNION ALL SELECT 'validation', CAST(validation AS BIGINT), 100.0 * validation / total FROM t
UNION ALL SELECT 'test', CAST(test AS BIGINT), 100.0 * test / total FROM t
"""


def class_by_split_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in each split, one column per split."""
    return ops.class_by_split(split_rows(spark, data_dir))


CLASS_BY_SPLIT_PIVOT_SQL = f"""{_QUOTAS}
SELECT class, CAST(sum(c - q1) AS BIGINT) AS train, CAST(sum(q1 - q2) AS BIGINT) AS validation,
       CAST(sum(q2) AS BIGINT) AS test, CAST(sum(c) AS BIGINT) AS total
FROM quota GROUP BY class ORDER BY class
"""


def _train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    labelled = split_rows(spark, data_dir)
    return labelled, labelled.where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity-based class weights from the training split."""
    _, train = _train(spark, data_dir)
    return ops.class_weights(train)


CLASS_WEIGHTS_SQL = f"""{_QUOTAS},
tc AS (SELECT class, CAST(sum(c - q1) AS BIGINT) AS n FROM quota GROUP BY class HAVING sum(c - q1) > 0),
w AS (SELECT class, n, 100.0 * n / sum(n) OVER () AS pct,
             CAST(sum(n) OVER () AS DOUBLE) / (count(*) OVER () * n) AS base_weight FROM tc)
SELECT class, n, pct, base_weight,
       CASE WHEN pct < 5 THEN 2.0 WHEN pct < 8 THEN 1.5 ELSE 1.0 END AS multiplier,
       base_weight * CASE WHEN pct < 5 THEN 2.0 WHEN pct < 8 THEN 1.5 ELSE 1.0 END AS weight
FROM w ORDER BY class
"""


def weighted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their class weight, ready for weighted fitting."""
    _, train = _train(spark, data_dir)
    return ops.weighted_rows(train, ops.class_weights(train)).select("slice_file_name", "class", "fold", "weight")


def class_weighted_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and split: rows, training class weight, weighted rows and share of the split."""
    labelled, train = _train(spark, data_dir)
    return ops.weighted_split_summary(labelled, ops.class_weights(train))


CLASS_WEIGHTED_SPLIT_SUMMARY_SQL = f"""{_QUOTAS},
tc AS (SELECT class, CAST(sum(c - q1) AS BIGINT) AS n FROM quota GROUP BY class HAVING sum(c - q1) > 0),
w AS (SELECT class, (CAST(sum(n) OVER () AS DOUBLE) / (count(*) OVER () * n))
             * CASE WHEN 100.0 * n / sum(n) OVER () < 5 THEN 2.0 WHEN 100.0 * n / sum(n) OVER () < 8 THEN 1.5 ELSE 1.0 END AS weight FROM tc),
cs AS (SELECT class, 'train' AS split, sum(c - q1) AS n FROM quota GROUP BY class
       UNION ALL SELECT class, 'validation', sum(q1 - q2) FROM quota GROUP BY class
       UNION ALL SELECT class, 'test', sum(q2) FROM quota GROUP BY class),
nz AS (SELECT class, split, CAST(n AS BIGINT) AS n FROM cs WHERE n > 0)
SELECT nz.class, nz.split, nz.n, w.weight, nz.n * w.weight AS weighted_n,
       100.0 * nz.n / sum(nz.n) OVER (PARTITION BY nz.split) AS share
FROM nz LEFT JOIN w USING (class)
"""


def split_leakage(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recordings whose cleaned clips the stratified split put into more than one split."""
    return ops.split_leakage(split_rows(spark, data_dir, seed))
