"""Silver, gold and analysis transformations, as lazy DataFrame functions.

Two presets of one computation exist and give different answers on purpose:

* the pipeline preset (``silver`` then ``gold``): drop NULL value texts,
  parse, cast, drop NaN, lag, change to two places, then fill NULL and NaN with 0;
* the analysis preset: drop incomplete rows first, parse, lag, change to
  four places, fill nothing.

"Daily" change means change since the previous surviving row: gaps are not
filled, so Monday is compared with Friday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.values import (
    is_nan_text,
    parse_day_first,
    pct_change,
    read_double,
    round_half_up,
)
from ratelake.operators.cleaning import clean_observations, fill_zero, filter_not_nan
from ratelake.operators.windows import with_previous, year_bucket

KEYS = ("series_code",)
ORDER = ("obs_date", "value")
MEASURES = ("value", "prev_value", "change_pct")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [T.StructField("prev_value", T.DoubleType()), T.StructField("change_pct", T.DoubleType())]
)


def silver(
    bronze: DataFrame, keys: Sequence[str] = KEYS, on_error: str = "null", extra: Sequence[str] = ()
) -> DataFrame:
    """Type and clean bronze rows into ``(*keys, obs_date, value, *extra)``."""
    return clean_observations(bronze, keys=keys, on_error=on_error, extra=extra)


def changes(
    df: DataFrame,
    keys: Sequence[str] = KEYS,
    places: int = 2,
    on_error: str = "null",
    bucket: Column | None = None,
    order: Sequence[str] = ORDER,
    value: str = "value",
) -> DataFrame:
    """Previous value and rounded percentage change, nothing filled."""
    out = with_previous(df, keys, order, value=value, bucket=bucket)
    return out.withColumn(
        "change_pct", round_half_up(pct_change(F.col(value), F.col("prev_value"), on_error), places)
    )


def gold(
    silver_df: DataFrame,
    keys: Sequence[str] = KEYS,
    on_error: str = "null",
    bucketed: bool = False,
    extra: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Gold rule: drop NaN, previous value, two-place change, NULL and NaN to 0.0.

    Silver holds one delivery per (series, day text), so a daily series is
    bounded by the calendar whatever the raw volume; the plain per-series
    window therefore never meets a hot key, and the raw rows' skew was
    already spread by bronze's (series, day text) shuffle. With
    ``bucketed`` the window runs per (series, year) and carries each year's
    last value over instead, for series that are not calendar-bounded; the
    result is identical. ``extra``
    columns (e.g. lineage) ride along unchanged; ``tiebreak`` columns order
    rows that tie on date and value, which fixes which of them carries which
    extra values without changing any gold value.
    """
    bucket = year_bucket("obs_date") if bucketed else None
    order = (*ORDER, *tiebreak)
    df = changes(filter_not_nan(silver_df), keys=keys, places=2, on_error=on_error, bucket=bucket, order=order)
    return fill_zero(df, MEASURES).select(*keys, "obs_date", *MEASURES, *extra)


def analysis_long(bronze: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Analysis preset on long raw rows of every series.

    Drops rows with a NULL date text, a NULL value text or a NaN value text
    first; then parses, lags per series and rounds the change to four places.
    A junk value text survives the drop and becomes a NULL value.
    """
    kept = bronze.where(F.col("Tarih").isNotNull() & F.col("value").isNotNull() & ~is_nan_text("value"))
    typed = kept.select(
        *[F.col(k) for k in keys],
        parse_day_first("Tarih").alias("obs_date"),
        read_double("value").alias("value"),
    )
    return changes(typed, keys=keys, places=4).select(
        *keys, "obs_date", "value", "prev_value", "change_pct"
    )
