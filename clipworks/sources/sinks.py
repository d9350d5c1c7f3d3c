"""Table sinks: whole tables in Parquet (optionally partitioned), CSV on request.

A sink never replaces what is already at its path: writing to an existing table stops the
job with an error, so earlier output is never deleted.  Give each run its own output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyResultError(RuntimeError):
    """Raised before any write when a job has nothing to write."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail with :class:`EmptyResultError` when ``df`` has no row (a ``LIMIT 1`` probe, not a count)."""
    if df.isEmpty():
        raise EmptyResultError(f"{what}: no rows")
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new table at ``path`` (an error if one exists there); returns the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_text(lines: DataFrame, path: str) -> str:
    """Write a one-string-column DataFrame as plain text lines to a new folder at ``path``."""
    lines.coalesce(1).write.mode("errorifexists").text(path)
    return path
