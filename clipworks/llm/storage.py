"""Tables written between the steps of a job, in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipworks.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read again: later steps start from the files, whichever executor is lost."""
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
