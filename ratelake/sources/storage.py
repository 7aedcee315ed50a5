"""Layer locations, Parquet and CSV sinks, and reading layers back.

Layers live under one root folder given by the caller::

    root/bronze   raw rows as delivered
    root/silver   typed and cleaned
    root/gold     previous value and percentage change
    root/quarantine/...  rows or answers set aside, with a reason

Jobs that need a place of their own (exports, read-back checks) take a
fresh folder under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting, so every executor sees it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


def layer_path(root: str, layer: str) -> str:
    return os.path.join(root, layer)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors see"
        )
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"ratelake-{label}-{uuid.uuid4().hex}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    one_file: bool = False,
    compression: str = "snappy",
    rows_per_file: int = 0,
) -> None:
    """Write Snappy Parquet, replacing whatever the folder held.

    ``one_file`` writes one data file for the whole layer, or one per
    partition folder when ``partition_by`` is given: rows of one partition
    value are gathered into one task, so no folder gets two files and no
    task writes an empty file for a value it does not hold.

    ``rows_per_file`` caps the rows of a file; a larger one is followed by the next.
    """
    if one_file:
        df = df.repartition(*partition_by) if partition_by else df.repartition(1)
    w = df.write.mode("overwrite").option("compression", compression).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """An intermediate table kept in the shared folder, for steps that would each compute it again."""
    path = new_run_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact(spark: SparkSession, source: str, target: str, schema: T.StructType) -> None:
    """Copy a Parquet folder of many small files into few that each have about the session's
    advisory partition size, whatever the size of the layer."""
    write_parquet(spark.read.schema(schema).parquet(source).hint("rebalance"), target)


def export_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated text with one header line, replacing old output.

    Dates come out as ``yyyy-MM-dd`` and doubles in their exact shortest
    text; NULL is an empty field and NaN the text ``NaN``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet folder; ``None`` when it does not exist."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e.getCondition() or "") or "Path does not exist" in str(e):
            return None
        raise


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names and types, ignoring nullability."""
    got = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"column {f.name} is {got[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    extra = [n for n in got if n not in {f.name for f in declared.fields}]
    problems.extend(f"unexpected column {n}" for n in extra)
    return problems
