"""Corpus jobs over the tables of one data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.llm import bpe, decontamination, infill, lattice, nearest, personal, quality, repeats, sharding, similarity, whitening, wrappers
from clipworks.llm.storage import stored
from clipworks.sources.tables import read_table

SHARDS = 16
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SUBWORD_MODEL = "piece_bpe_32k.model"
#: Embeddings are whitened in whole steps of 1/64, shifted to be positive, so that their sums are exact.
EMBEDDING_STEPS, EMBEDDING_SHIFT = 64, 1_000_000


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int = 2) -> Column:
    """A fixed share of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _equals(value: str) -> Callable[[Column], Column]:
    return lambda x: x == value


def _sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice, beside that by plain word counts."""
    docs = read_table(spark, data_dir, "documents")
    model = lattice.fit_lattice(docs, ~_held_out(7), _vocabulary(SUBWORD_MODEL))
    scored = lattice.score_documents(docs, model)
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.training_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, _vocabulary(BPE_RANKS))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of which benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_passages(docs, read_table(spark, data_dir, "benchmark"))
    found = F.col("passages")
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", found["items"])).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal shard sizes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts by kind, a digest of the strict ones, and all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(personal.with_candidates(docs).select("doc_id", "candidates"), "personal-data")
    model = personal.fit_spans(found)
    spelled = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    strict = F.filter("candidates", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, _equals(kind)), False)).cast("long").alias(f"n_{kind}") for kind in personal.STRICT_KINDS]
    return found.select("doc_id", *counts, _sha256(spelled(strict)).alias("base_sha256"), spelled(personal.personal_spans(model)).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    file = nearest.approximation_file(read_table(spark, data_dir, "embeddings"))
    return nearest.nearest(file, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates (five-word shingles, similarity 0.8 or more) of every document."""
    return similarity.near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document in passages of fifty bytes or more that an earlier document holds."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), _sha256(F.col("kept")).alias("kept_sha256"))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part lengths of every document arranged for fill-in-middle training, with digests of the result and of the text rebuilt from it."""
    arranged = infill.restore_texts(infill.arrange_texts(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    made = F.col("infill")
    return arranged.select(
        "doc_id",
        made["lines"].alias("n"),
        made["form"].alias("form"),
        made["prefix_chars"].alias("prefix_chars"),
        made["middle_chars"].alias("middle_chars"),
        _sha256(made["output"]).alias("output_sha256"),
        _sha256(F.col("restored")).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the whitened space of its table's leading components, one row for each component."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = whitening.usable_vectors(embeddings, EMBEDDING_STEPS, EMBEDDING_SHIFT)
    fitted = whitening.fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], schema)
    shares = F.array(*map(F.lit, fitted.explained.tolist()))
    rows = whitening.whiten(vectors, fitted).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out(3, 1)))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), score.alias("score"), (score >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"))
