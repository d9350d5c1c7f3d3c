"""Readers for the corpus tables.

Every reader declares its schema; nothing is inferred from the data.  Parquet is the
storage format at rest, CSV is accepted for the raw metadata export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables (``clip_meta``, ``clip_files`` ...) from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_clip_meta_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw metadata export (header row, comma separated) read with the declared clip schema.

    Malformed numbers become nulls (PERMISSIVE) instead of failing the scan or widening a type.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .schema(schemas.CLIP_META)
        .csv(path)
    )


def read_folder_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List the files below ``root`` as ``(path, length, modification_time)`` without reading their bytes.

    ``binaryFile`` prunes the ``content`` column when it is not selected, so only the file
    system metadata is fetched.  Paths are made relative to ``root`` so they compare with
    ``audio/fold{n}/{name}`` style keys.
    """
    root_uri = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root_uri)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    # binaryFile returns absolute URIs (file:/..., hdfs://...); keep the part from the root's last folder on.
    base = root_uri.rsplit("/", 1)[-1]
    return listing.withColumn(
        "path", F.regexp_extract("path", rf"(?:^|/)({_regex_escape(base)}/.*)$", 1)
    )


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
