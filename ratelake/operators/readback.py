"""Order-free comparison of two DataFrames, as used by read-back checks.

Each side is read once and summed up without a shuffle: its rows are counted, and two hashes
of each row are added up. Equal sums mean the same rows with the same repeats, whatever their
order. NULL equals NULL and NaN equals NaN, which is the equality a stored copy must keep.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Comparison:
    rows_source: int
    rows_read: int
    same: bool


def _hashed(schema: T.StructType) -> list[Column]:
    # A hash skips NULLs, so their places are hashed as well. -0.0 + 0.0 is 0.0, as equality has it.
    floating = (T.DoubleType, T.FloatType)
    values = [F.col(f.name) + 0.0 if isinstance(f.dataType, floating) else F.col(f.name) for f in schema.fields]
    return [*values, *(F.col(f.name).isNull() for f in schema.fields)]


def _sums(schema: T.StructType) -> list[Column]:
    row = _hashed(schema)
    hashes = F.xxhash64(*row), F.xxhash64(F.lit(1), *reversed(row))
    return [F.count(F.lit(1)).alias("rows"), *(F.sum(h.cast("decimal(20,0)")).alias(f"sum{k}") for k, h in enumerate(hashes))]


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sums of their hashes; two row sets with equal prints are the same."""
    return tuple(df.agg(*_sums(df.schema)).first())


def fingerprint_while(df: DataFrame, write: Callable[[DataFrame], None]) -> tuple:
    """The fingerprint of ``df``, taken as ``write`` computes its rows, so that they are computed once."""
    seen = Observation()
    write(df.observe(seen, *_sums(df.schema)))
    found = seen.get
    return found.get("rows", 0), found.get("sum0"), found.get("sum1")


def compare(source: DataFrame, read: DataFrame) -> Comparison:
    """Row counts of both sides and whether they hold the same multiset of rows."""
    return compare_prints(fingerprint(source), fingerprint(read.select(*source.columns)))


def compare_prints(a: tuple, b: tuple) -> Comparison:
    return Comparison(int(a[0]), int(b[0]), a == b)


def same_rows(source: DataFrame, read: DataFrame) -> bool:
    return compare(source, read).same
