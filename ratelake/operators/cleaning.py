"""Row filters, fills and typed projections used between the layers.

Order matters and is kept deliberately: the NULL filter runs on the raw
text before any cast, so a text that fails to cast survives as a NULL
value; the NaN filter runs after the cast; the zero fill runs last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.values import parse_day_first, read_double


def filter_not_null(df: DataFrame, column: str = "value") -> DataFrame:
    """Keep rows whose column is not NULL; NaN, empty and junk texts stay."""
    return df.where(F.col(column).isNotNull())


def filter_not_nan(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows whose double column is NaN; NULL and infinities stay."""
    return df.where(~F.coalesce(F.isnan(F.col(column)), F.lit(False)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any column or NaN in any floating column."""
    cols = list(subset) if subset is not None else df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def fill_zero(df: DataFrame, columns: Iterable[str], nan_too: bool = True) -> DataFrame:
    """Replace NULL (and, by default, NaN) by 0.0 in the given columns only.

    Keys, dates and other columns are never touched; infinities stay.
    """
    repl = {}
    for c in columns:
        col = F.col(c)
        filled = F.when(col.isNull() | F.isnan(col), F.lit(0.0)) if nan_too else F.when(col.isNull(), F.lit(0.0))
        repl[c] = filled.otherwise(col)
    return df.withColumns(repl)


def clean_observations(
    bronze: DataFrame,
    keys: Sequence[str] = ("series_code",),
    date_text: str = "Tarih",
    value_text: str = "value",
    on_error: str = "null",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Silver rule: drop NULL value texts, parse the day-first date, cast.

    Returns ``(*keys, obs_date, value, *extra)``. NaN values, NULL dates and
    repeated dates all stay; a text that is not a number becomes a NULL value.
    """
    return filter_not_null(bronze, value_text).select(
        *[F.col(k) for k in keys],
        parse_day_first(date_text, on_error).alias("obs_date"),
        read_double(value_text, on_error).alias("value"),
        *[F.col(c) for c in extra],
    )


def clean_typed_observations(
    df: DataFrame,
    keys: Sequence[str] = ("series_code",),
    date_text: str = "Tarih",
    value: str = "value",
    on_error: str = "null",
) -> DataFrame:
    """Silver rule for values that are already doubles (client frames)."""
    return filter_not_null(df, value).select(
        *[F.col(k) for k in keys],
        parse_day_first(date_text, on_error).alias("obs_date"),
        F.col(value).cast("double").alias("value"),
    )


def valid_observations(silver: DataFrame) -> DataFrame:
    """Silver rows with a real date and a value that is neither NULL nor NaN."""
    return silver.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def codes_as_dotted(codes: Iterable[str]) -> list[str]:
    """Series codes as the catalog writes them: underscores read as dots."""
    return [c.replace("_", ".") for c in codes]


def select_series_range(
    silver: DataFrame, codes: Iterable[str], start, end, code_col: str = "series_code"
) -> DataFrame:
    """Rows of the given series within ``[start, end]``; NULL dates are out.

    A code may be written dotted or with underscores (the column-name form);
    case counts.
    """
    wanted = sorted(set(codes_as_dotted(codes)))
    return silver.where(
        F.col(code_col).isin(wanted) & F.col("obs_date").between(F.lit(start), F.lit(end))
    )
