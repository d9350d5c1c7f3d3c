"""Cleaning a text corpus for training: from raw documents to token ids.

``run`` applies the stages one after the other to the ``documents`` of a data folder.  Each stage works on all that its predecessor kept;
its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.llm import bpe, decontamination, personal, similarity, toxicity
from clipworks.llm.queries import BPE_RANKS
from clipworks.llm.storage import stored
from clipworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted to the folder's labels, does not reject."""
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the folder's benchmark."""
    return decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal.mask_personal_data(docs, personal.fit_spans(personal.with_candidates(docs.select("text"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the cleaned documents."""
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], BPE_RANKS))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
