"""The bronze state: every delivered day kept from its latest delivery.

A *delivery* is the rows of one ``(request_id, series_code)``. Deliveries
overlap: the same (series, day) comes back in many requests, sometimes with
a revised value, sometimes as an exact replay. Bronze keeps, for each
``(series_code, Tarih text)`` pair, the rows of the latest delivery that
carries it (greatest ``fetched_at``, then ``request_id``), exact repeats
once, all columns exactly as delivered.

Plan shape: each task first drops the rows it knows to be outdated, as another
of its rows carries the same day later. Only the rest is shuffled, so a day that
comes in very many deliveries doesn't gather them in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ("series_code", "Tarih")


def delivery_order_number(time_col: str = "fetched_at", id_col: str = "request_id") -> Column:
    """The delivery order as one ``decimal(38,0)``: fetch time in microseconds, then the id.

    Later time wins, then the larger id, as a fixed-width value, so ``max``,
    ``max_by`` and ``min_by`` over it plan as hash aggregates.
    """
    def dec(x):
        return F.lit(Decimal(x)).cast("decimal(38,0)")

    micros = F.unix_micros(F.col(time_col)).cast("decimal(38,0)")
    shifted_id = F.col(id_col).cast("decimal(38,0)") + dec(2**63)
    return (micros * dec(10**20) + shifted_id).cast("decimal(38,0)")


def _day_digits(text: str) -> Column:
    """A day-first text as the number yyyymmdd, 0 if it has no such digits; no date is checked, as only the order of days counts."""
    digits = F.concat(F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.coalesce(digits.try_cast("int"), F.lit(0)).cast("long")


def latest_delivery_rows(
    raw: DataFrame,
    day_key: tuple[str, ...] = DAY_KEY,
    time_col: str = "fetched_at",
    id_col: str = "request_id",
) -> DataFrame:
    """Keep the rows of the latest delivery per day key; exact repeats once.

    NULL key values compare equal (a NULL date text is one day key).
    Deliveries never remove days they do not carry, and a request with no
    rows for a series changes nothing for it, since only rows that exist
    take part.
    """
    # The number goes first, as rows are sorted much faster by it than by texts that begin alike.
    # It keeps neighbouring days of a series together, so what is shuffled compresses well.
    near = F.shiftleft(F.hash(*day_key[:-1]).cast("long"), 32) + _day_digits(day_key[-1])
    latest_first = Window.partitionBy(near, *day_key).orderBy(F.desc(time_col), F.desc(id_col))
    latest = raw.withColumn("_rank", F.rank().over(latest_first)).where("_rank = 1").drop("_rank")
    # One delivery per day is left: few rows per series, so they are clustered by
    # series, which also serves any per-series window downstream.
    return latest.repartition(day_key[0]).dropDuplicates()


def bronze_state(raw: DataFrame) -> DataFrame:
    """Bronze from raw row deliveries (``rate_observations`` shape)."""
    return latest_delivery_rows(raw)


def as_known_at(raw: DataFrame, known_at, time_col: str = "fetched_at") -> DataFrame:
    """Only the answers fetched on or before ``known_at``.

    Filtering before the latest-delivery rule reproduces bronze exactly as
    it stood at that moment; the filter reaches the Parquet scan.
    """
    return raw.where(F.col(time_col) <= F.lit(known_at))
