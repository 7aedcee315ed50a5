"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratelake.sources.storage import new_run_dir


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    Later steps then start from the stored rows: nothing before them runs
    twice, and a lost executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
