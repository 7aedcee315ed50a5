"""Previous-observation windows, keyed and bucketed.

``with_previous`` attaches the preceding row's value within each key, in a
given ascending order with NULL first (and NaN after every number, as Spark
orders doubles). Two plans compute the same column:

* keyed: one window partitioned by the keys. Right when every key is small
  enough for one task, e.g. a daily series (bounded by the calendar).
* bucketed: the order is cut into buckets (say, days of the timestamp), the
  window runs per ``(keys, bucket)``, and each bucket's first row takes the
  last value of the previous non-empty bucket from a small table of bucket
  tails. One very long or hot series is spread over many tasks, and the big
  side is shuffled once: the tails are read off the window output and the
  join reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_ROW = "_row_in_bucket"
_SIZE = "_bucket_rows"
_PREV = "_prev_in_bucket"
_TAIL = "_bucket_tail"
_CARRY = "_carried_prev"

# Bucket used for rows whose ordering column is NULL; they sort first.
NULL_BUCKET = -(2**62)


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "value",
    out: str = "prev_value",
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the previous row's ``value`` within ``keys`` in ``order``.

    ``bucket`` (optional) must be a long-valued expression that never
    decreases along ``order`` within a key, NULL only where the first order
    column is NULL. With it the bucketed plan is used. A NULL predecessor
    is passed on as NULL, never skipped.
    """
    if bucket is None:
        w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order(order))
        return df.withColumn(out, F.lag(F.col(value)).over(w))
    return _bucketed_previous(df, list(keys), list(order), value, out, bucket)


def _bucketed_previous(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str, bucket: Column
) -> DataFrame:
    part = keys + [_BUCKET]
    staged = df.withColumn(_BUCKET, F.coalesce(bucket.cast("long"), F.lit(NULL_BUCKET)))
    w = Window.partitionBy(*[F.col(c) for c in part]).orderBy(*_order(order))
    whole = Window.partitionBy(*[F.col(c) for c in part])
    staged = (
        staged.withColumn(_PREV, F.lag(F.col(value)).over(w))
        .withColumn(_ROW, F.row_number().over(w))
        .withColumn(_SIZE, F.count(F.lit(1)).over(whole))
    )

    # Last row of each non-empty bucket, read off the same window output, so
    # this branch reuses the window's shuffle instead of scanning again.
    tails = staged.where(F.col(_ROW) == F.col(_SIZE)).select(*part, F.col(value).alias(_TAIL))
    tails = tails.withColumn(
        _CARRY,
        F.lag(F.col(_TAIL)).over(Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(_BUCKET))),
    ).select(*[F.col(c).alias(f"_t_{c}") for c in part], _CARRY)

    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in part]
    joined = staged.join(tails, on=cond, how="left")
    return joined.withColumn(
        out, F.when(F.col(_ROW) == 1, F.col(_CARRY)).otherwise(F.col(_PREV))
    ).drop(_BUCKET, _ROW, _SIZE, _PREV, _CARRY, *[f"_t_{c}" for c in part])


def with_ranges(df: DataFrame, order: Sequence[str], rows_per_range: int, out: str = "range") -> DataFrame:
    """Number the rows by range along ``order``, each range holding about ``rows_per_range``.

    The ranges follow the rows and not the clock, so a burst of events within one second is
    split like any other stretch. Store the result before using it twice: Spark finds the
    bounds from a sample, which another run may draw differently.
    """
    ranges = 1 + df.count() // rows_per_range
    return df.repartitionByRange(ranges, *_order(order)).withColumn(out, F.spark_partition_id())


def day_bucket(ts_col: str) -> Column:
    """Days since the epoch of a timestamp or date column."""
    return F.unix_date(F.to_date(F.col(ts_col))).cast("long")


def hour_bucket(ts_col: str) -> Column:
    """Hours since the epoch of a timestamp column, on its wall clock."""
    c = F.col(ts_col)
    return (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)).cast("long")


def year_bucket(date_col: str) -> Column:
    """Calendar year of a date column."""
    return F.year(F.col(date_col)).cast("long")
