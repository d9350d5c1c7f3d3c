"""Embedding jobs: frame embeddings from a user-supplied network, pooled clip vectors, failed
embeddings, standardised vectors, the training matrix of all splits and per-split coverage.
``*_SQL`` constants state results for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.operators import corpus as corpus_ops
from clipworks.operators import embeddings as ops
from clipworks.operators import inference
from clipworks.plans.splits import split_rows
from clipworks.plans.tables import Corpus
from clipworks.session import cut_lineage
from clipworks.sources.sinks import write_table


def mean_pooled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean vector per clip from its distinct non-null frame embeddings."""
    return ops.mean_pooled(Corpus(spark, data_dir).frame_embeddings)


_POOLED = """
WITH d AS (SELECT DISTINCT clip_id, frame_no, embedding FROM frame_embeddings WHERE embedding IS NOT NULL),
w AS (SELECT clip_id, count(*) AS n_frames FROM d GROUP BY clip_id HAVING min(len(embedding)) = max(len(embedding))),
e AS (SELECT clip_id, unnest(range(1, len(embedding) + 1)) AS i, unnest(embedding) AS x FROM d WHERE clip_id IN (SELECT clip_id FROM w)),
a AS (SELECT clip_id, i, avg(CAST(x AS DOUBLE)) AS m FROM e GROUP BY clip_id, i),
p AS (SELECT a.clip_id, CAST(w.n_frames AS INTEGER) AS n_frames, CAST(count(*) AS INTEGER) AS dim,
             list(m ORDER BY i) AS vector, bool_and(m = 0) AS is_zero
      FROM a JOIN w USING (clip_id) GROUP BY a.clip_id, w.n_frames)
"""

MEAN_POOLED_EMBEDDINGS_SQL = f"""{_POOLED}
SELECT clip_id, n_frames, dim, vector, is_zero FROM p
"""


def failed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clips whose embedding failed: no vector, mixed widths or an all-zero pooled vector."""
    frames = Corpus(spark, data_dir).frame_embeddings
    return ops.failed_embeddings(frames, ops.mean_pooled(frames))


FAILED_EMBEDDINGS_SQL = f"""{_POOLED},
wd AS (SELECT clip_id, list_sort(list_distinct(COALESCE(list(len(embedding)) FILTER (WHERE embedding IS NOT NULL), []))) AS widths
       FROM frame_embeddings GROUP BY clip_id)
SELECT clip_id,
       CASE WHEN len(widths) = 0 THEN 'no_vector' WHEN len(widths) > 1 THEN 'mixed_width' ELSE 'zero_vector' END AS reason,
       CAST(widths AS INTEGER[]) AS detail
FROM wd LEFT JOIN p USING (clip_id)
WHERE len(widths) = 0 OR len(widths) > 1 OR p.is_zero
"""


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled vectors standardised per position (zero mean, unit sample deviation).

    The pooled vectors are materialised once: the scaling reads them for the modal width,
    the statistics and the scaled rows, and each read would otherwise pool the frames again.
    """
    return ops.standardise(cut_lineage(mean_pooled_embeddings(spark, data_dir)))


FEATURE_SCALING_SQL = f"""{_POOLED},
dims AS (SELECT dim, count(*) AS c FROM p WHERE NOT is_zero GROUP BY dim),
md AS (SELECT dim FROM dims ORDER BY c DESC, dim DESC LIMIT 1),
r AS (SELECT clip_id, vector FROM p WHERE NOT is_zero AND dim = (SELECT dim FROM md)),
ev AS (SELECT clip_id, unnest(range(1, len(vector) + 1)) AS i, unnest(vector) AS x FROM r),
s AS (SELECT i, avg(x) AS m, stddev_samp(x) AS sd FROM ev GROUP BY i)
SELECT clip_id, list(CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN 0.0 ELSE (x - m) / sd END ORDER BY i) AS scaled
FROM ev JOIN s USING (i) GROUP BY clip_id
"""


def build_training_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training matrix of all splits: one pooled vector per usable split clip with class, label index and split.

    With ``output_dir`` the matrix is stored once (keyed by clip, partitioned by split) for
    training and scoring, with a one-row count of split clips dropped for a missing or failed
    vector; the stored matrix is returned.
    """
    c = Corpus(spark, data_dir)
    labelled = split_rows(spark, data_dir)
    matrix = ops.training_matrix(labelled, ops.mean_pooled(c.frame_embeddings), corpus_ops.label_encoding(c.target_classes))
    if output_dir is None:
        return matrix
    base = output_dir.rstrip("/")
    path = write_table(matrix, f"{base}/training_matrix", partition_by=["split"])
    stored = spark.read.parquet(path).select("clip_id", "split", "class", "label_index", "dim", "vector")
    names = labelled.select("slice_file_name").distinct()
    dropped = names.join(stored, names["slice_file_name"] == stored["clip_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("dropped")
    )
    write_table(dropped, f"{base}/training_matrix_dropped")
    return stored


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: clips, clips with embeddings, clips with a usable pooled vector."""
    c = Corpus(spark, data_dir)
    labelled = split_rows(spark, data_dir)
    matrix = ops.training_matrix(labelled, ops.mean_pooled(c.frame_embeddings), corpus_ops.label_encoding(c.target_classes))
    return ops.coverage(labelled, c.frame_embeddings, matrix)


def frame_embedding_inference(
    spark: SparkSession, data_dir: str, load_network, rate: int = 16000, seconds: float = 3.0
) -> DataFrame:
    """Per-frame embeddings of every decoded clip from a user-supplied network.

    Each clip's first ``seconds`` are converted to ``rate`` (the network's input rate), peak
    normalised when louder than full scale and zero padded to exactly ``seconds``; the
    network, built by ``load_network`` once per task, turns each into frame vectors.
    The result has the layout of the ``frame_embeddings`` table.
    """
    waves = Corpus(spark, data_dir).clip_waves.where(F.size("samples") > 0)
    return inference.clip_frame_embeddings(waves, load_network, rate, seconds)
