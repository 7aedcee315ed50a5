"""Single steps of the layer rules, each runnable over the raw tables.

These expose one rule at a time (parse, cast, filter, lag, change, round,
preview, select) so that each can be checked and reused on its own. All are
lazy; the ``on_error="raise"`` modes fail the job on the first bad input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.values import parse_day_first, pct_change as pct_change_col, read_double, round_half_up as round_col
from ratelake.operators.bronze import bronze_state
from ratelake.operators.cleaning import filter_not_nan as drop_nan_rows
from ratelake.operators.cleaning import filter_not_null as keep_not_null
from ratelake.operators.cleaning import select_series_range as select_range
from ratelake.operators.windows import with_previous, with_ranges
from ratelake.plans import sql
from ratelake.plans.layers import analysis_long
from ratelake.plans.medallion import gold_rows, silver_rows
from ratelake.sources.storage import stored
from ratelake.sources.tables import read_table


def parse_date(spark: SparkSession, tables_dir: str, on_error: str = "null") -> DataFrame:
    """Every raw row with its day-first date text read strictly."""
    raw = read_table(spark, tables_dir, "rate_observations")
    return raw.select("request_id", "series_code", "Tarih", parse_day_first("Tarih", on_error).alias("obs_date"))


def cast_double(spark: SparkSession, tables_dir: str, on_error: str = "null") -> DataFrame:
    """Every raw row with its rate text read as a double (NaN apart from NULL)."""
    raw = read_table(spark, tables_dir, "rate_observations")
    return raw.select(
        "request_id", "series_code", F.col("value").alias("raw_value"), read_double("value", on_error).alias("value")
    )


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose value text is not NULL; junk texts stay."""
    return keep_not_null(read_table(spark, tables_dir, "rate_observations"))


def filter_not_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose value is not NaN; NULL values stay."""
    return drop_nan_rows(silver_rows(spark, tables_dir))


def previous_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with the previous row's value in their series (NaN kept)."""
    return with_previous(silver_rows(spark, tables_dir), ["series_code"], ["obs_date", "value"])


def previous_value_long(spark: SparkSession, tables_dir: str, rows_per_range: int = 500_000) -> DataFrame:
    """All events as one long series, lagged without a single-task window.

    The order (ts, event_id, value) is cut into ranges of similar row count, and each range
    takes over the last value of the one before; see the bucketed plan of ``with_previous``.
    """
    order = ["ts", "event_id", "value"]
    events = read_table(spark, tables_dir, "events").select("event_id", "ts", "value")
    ranged = stored(with_ranges(events, order, rows_per_range), "ranges")
    return with_previous(ranged, [], order, bucket=F.col("range")).drop("range")


def pct_change(spark: SparkSession, tables_dir: str, on_error: str = "null") -> DataFrame:
    """Unrounded percentage change from the previous value."""
    return previous_value(spark, tables_dir).withColumn(
        "change_pct", pct_change_col("value", "prev_value", on_error)
    )


def round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage changes rounded to two and four places, halves away from zero."""
    return pct_change(spark, tables_dir).select(
        "series_code",
        "obs_date",
        "change_pct",
        round_col("change_pct", 2).alias("change_2"),
        round_col("change_pct", 4).alias("change_4"),
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each series' first ``n`` gold rows in gold order, ranked 1..n.

    Planned as a per-partition group limit before the shuffle, so only
    ``n`` rows per series and partition move.
    """
    w = Window.partitionBy("series_code").orderBy(F.col("obs_date").asc_nulls_first(), F.col("value").asc_nulls_first())
    g = gold_rows(spark, tables_dir)
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("series_code", "rank", "obs_date", "value", "prev_value", "change_pct")
    )


SELECTED_CODES = ("XR.D.USD.S", "XR_D_EUR_S")
SELECTED_START = "2024-01-01"
SELECTED_END = "2025-12-31"


def select_series_range(
    spark: SparkSession,
    tables_dir: str,
    codes: Iterable[str] = SELECTED_CODES,
    start: str = SELECTED_START,
    end: str = SELECTED_END,
) -> DataFrame:
    """Silver rows of some series within a date range, both ends inclusive."""
    return select_range(silver_rows(spark, tables_dir), codes, F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def analysis_preset_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis preset on long bronze rows of every series."""
    return analysis_long(bronze_state(read_table(spark, tables_dir, "rate_observations")))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw observations scanned with their declared schema (pruning and filters reach the scan)."""
    return read_table(spark, tables_dir, "rate_observations")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the date text and the rate text replaced in place by their typed readings."""
    raw = read_table(spark, tables_dir, "rate_observations")
    return raw.withColumns({"Tarih": parse_day_first("Tarih"), "value": read_double("value")})


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze projected to series, typed date and value under their layer names; nothing else kept."""
    bronze = bronze_state(read_table(spark, tables_dir, "rate_observations"))
    return bronze.select(
        "series_code", parse_day_first("Tarih").alias("obs_date"), read_double("value").alias("value")
    )


def ordered_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver row's position in its series' chronological order (date, then value, NULL first)."""
    w = Window.partitionBy("series_code").orderBy(F.col("obs_date").asc_nulls_first(), F.col("value").asc_nulls_first())
    return silver_rows(spark, tables_dir).withColumn("seq", F.row_number().over(w))


def big_moves(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Gold rows whose daily change is ``threshold`` percent or more either way."""
    return gold_rows(spark, tables_dir).where(F.abs(F.col("change_pct")) >= threshold)


PARSE_DATE_SQL = f"SELECT request_id, series_code, Tarih, {sql.parse_date('Tarih')} AS obs_date FROM rate_observations"
CAST_DOUBLE_SQL = (
    f"SELECT request_id, series_code, value AS raw_value, {sql.read_double('value')} AS value FROM rate_observations"
)
FILTER_NOT_NULL_SQL = "SELECT * FROM rate_observations WHERE value IS NOT NULL"
_SILVER = sql.with_ctes(sql.bronze_cte(), sql.silver_cte())
FILTER_NOT_NAN_SQL = _SILVER + "SELECT * FROM silver WHERE NOT coalesce(isnan(value), false)"
PREVIOUS_VALUE_SQL = _SILVER + (
    "SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY obs_date NULLS FIRST, value NULLS FIRST) "
    "AS prev_value FROM silver"
)
PREVIOUS_VALUE_LONG_SQL = (
    "SELECT event_id, ts, value, lag(value) OVER (ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value NULLS FIRST) "
    "AS prev_value FROM events"
)
_PREV = sql.with_ctes(
    sql.bronze_cte(),
    sql.silver_cte(),
    "prev AS (SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY obs_date NULLS FIRST, value NULLS FIRST) "
    "AS prev_value FROM silver)",
)
PCT_CHANGE_SQL = _PREV + f"SELECT *, {sql.pct_change('value', 'prev_value')} AS change_pct FROM prev"
ROUND_HALF_UP_SQL = (
    _PREV
    + f""", pc AS (SELECT *, {sql.pct_change('value', 'prev_value')} AS change_pct FROM prev)
SELECT series_code, obs_date, change_pct,
       CASE WHEN isnan(change_pct) OR isinf(change_pct) THEN change_pct ELSE {sql.round_half_up('change_pct', 2)} END AS change_2,
       CASE WHEN isnan(change_pct) OR isinf(change_pct) THEN change_pct ELSE {sql.round_half_up('change_pct', 4)} END AS change_4
FROM pc"""
)
PREVIEW_ROWS_SQL = sql.LAYERS + (
    "SELECT series_code, rank::INTEGER AS rank, obs_date, value, prev_value, change_pct FROM ("
    "SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY obs_date NULLS FIRST, value NULLS FIRST) AS rank "
    "FROM gold) WHERE rank <= 5"
)
SELECT_SERIES_RANGE_SQL = _SILVER + (
    "SELECT * FROM silver WHERE series_code IN ('XR.D.USD.S', 'XR.D.EUR.S') "
    "AND obs_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"
)
ANALYSIS_PRESET_LONG_SQL = sql.with_ctes(
    sql.bronze_cte(),
    f"""typed AS (
  SELECT series_code, {sql.parse_date('Tarih')} AS obs_date, {sql.read_double('value')} AS value
  FROM bronze WHERE Tarih IS NOT NULL AND value IS NOT NULL AND NOT {sql.is_nan_text('value')}
), lagged AS (
  SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY obs_date NULLS FIRST, value NULLS FIRST) AS prev_value
  FROM typed
)""",
) + f"SELECT series_code, obs_date, value, prev_value, {sql.round_half_up(sql.pct_change('value', 'prev_value'), 4)} AS change_pct FROM lagged"
PARQUET_SCAN_SQL = "SELECT * FROM rate_observations"
DERIVE_COLUMN_SQL = (
    f"SELECT request_id, series_code, {sql.parse_date('Tarih')} AS Tarih, {sql.read_double('value')} AS value, "
    "fetched_at FROM rate_observations"
)
PROJECT_RENAME_SQL = sql.with_ctes(sql.bronze_cte()) + (
    f"SELECT series_code, {sql.parse_date('Tarih')} AS obs_date, {sql.read_double('value')} AS value FROM bronze"
)
ORDERED_WINDOW_SQL = _SILVER + (
    "SELECT *, (row_number() OVER (PARTITION BY series_code ORDER BY obs_date NULLS FIRST, value NULLS FIRST))::INTEGER "
    "AS seq FROM silver"
)
BIG_MOVES_SQL = sql.LAYERS + "SELECT * FROM gold WHERE abs(change_pct) >= 5.0"
