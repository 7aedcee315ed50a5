"""Bronze, silver and gold: the layer jobs and the whole run.

Stages communicate through Parquet folders under one root:

* bronze: the raw rows of the latest delivery per (series, day text);
* silver: typed and cleaned rows;
* gold: previous value and percentage change;
* ingest_log: rows that arrived per request and series, one folder per run;
* run_status: the status table of each whole run, one folder per run;
* quarantine/silver: bronze rows that silver turns into a NULL date or
  value, with the reason, written beside silver.

The layers are stored per series, and a small state table says which files count
(``ratelake.sources.state``). Whole runs and refreshes share it, so either may follow the
other, and a failed stage leaves its layer as readers knew it.

Each stage reports ``(stage, status, rows, seconds)``. Statuses: ``ok``,
``skipped_empty`` (nothing fetched: bronze is left untouched),
``skipped_missing_input`` (the upstream layer is absent) and ``failed``.
The whole run stops at the first stage that is not ``ok``, so a stale layer
is never reported as fresh.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratelake.operators.bronze import bronze_state
from ratelake.operators.checks import quarantine_rows, row_volume
from ratelake.plans import sql
from ratelake.plans.layers import GOLD_SCHEMA, SILVER_SCHEMA, gold, silver
from ratelake.sources.state import State, commit, read_layer, read_state, rows_written, write_side
from ratelake.sources.storage import layer_path, new_run_dir, read_parquet_or_none, write_parquet
from ratelake.sources.tables import RATE_OBSERVATIONS, read_table

OK = "ok"
SKIPPED_EMPTY = "skipped_empty"
SKIPPED_MISSING_INPUT = "skipped_missing_input"
FAILED = "failed"
WITHDRAWN = "_withdrawn"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


@dataclass
class StageResult:
    stage: str
    status: str
    rows: int
    seconds: float
    error: str | None = None
    state: State | None = None


def not_withdrawn(rows: DataFrame, root: str) -> DataFrame:
    """Raw rows without those of requests withdrawn under ``root``."""
    withdrawn = read_parquet_or_none(rows.sparkSession, layer_path(root, WITHDRAWN))
    return rows if withdrawn is None else rows.join(withdrawn.select("request_id").distinct(), "request_id", "left_anti").select(*rows.columns)


def land_bronze(raw: DataFrame, root: str, state: State | None = None, volume: DataFrame | None = None) -> State:
    """Merge delivered rows into bronze.

    Only the series in ``raw`` are read and rewritten. Their stored days that ``raw`` does
    not carry stay. Withdrawn answers are left out. Returns the new state of the root.
    ``volume`` is a stored list of the requests and series in ``raw``, if there is one: it gives
    the series without another pass over the rows.
    """
    spark = raw.sparkSession
    state = state or read_state(spark, root)
    new = not_withdrawn(raw.select(*RATE_OBSERVATIONS.fieldNames()).where("series_code is not null"), root)
    listed = new if volume is None else not_withdrawn(volume.where("series_code is not null"), root)
    touched = {r.series_code for r in listed.select("series_code").distinct().collect()}
    stored = read_layer(spark, root, state, "bronze", RATE_OBSERVATIONS, only=touched)
    write_side(bronze_state(new if stored is None else stored.unionByName(new)), root, state, "bronze")
    return commit(spark, root, state, "bronze", touched)


def build_silver(
    spark: SparkSession, root: str, state: State | None = None, on_error: str = "null", stale_only: bool = False
) -> State | None:
    """Type and clean bronze, all of it or just the series that changed since; ``None`` without bronze."""
    state = state or read_state(spark, root)
    series = state.behind("silver", "bronze") if stale_only else state.series("bronze")
    bronze = read_layer(spark, root, state, "bronze", RATE_OBSERVATIONS, only=series)
    if bronze is None:
        return None
    write_side(silver(bronze, on_error=on_error), root, state, "silver")
    return commit(spark, root, state, "silver", series)


def build_gold(
    spark: SparkSession, root: str, state: State | None = None, on_error: str = "null", stale_only: bool = False, batch: int | None = None
) -> State | None:
    """Changes from silver, all of it or just the series that changed since; ``None`` without silver."""
    state = state or read_state(spark, root)
    series = state.behind("gold", "silver") if stale_only else state.series("silver")
    silver_df = read_layer(spark, root, state, "silver", SILVER_SCHEMA, only=series)
    if silver_df is None:
        return None
    write_side(gold(silver_df, on_error=on_error), root, state, "gold")
    return commit(spark, root, state, "gold", series, batch)


def _stage(spark: SparkSession, root: str, stage: str, work: Callable[[], State | None]) -> StageResult:
    t0 = time.monotonic()
    try:
        state = work()
        if state is None:
            return StageResult(stage, SKIPPED_MISSING_INPUT, 0, time.monotonic() - t0)
        return StageResult(stage, OK, rows_written(spark, root, state, stage), time.monotonic() - t0, state=state)
    except Exception as e:  # reported as a stage status, and the run stops
        return StageResult(stage, FAILED, 0, time.monotonic() - t0, repr(e))


def run_bronze(raw: DataFrame, root: str) -> StageResult:
    """Land the latest delivered rows per series and day in bronze.

    An empty fetch writes nothing. The rows that arrived per request and series are
    logged beside bronze, one folder per run.
    """
    if raw.isEmpty():
        return StageResult("bronze", SKIPPED_EMPTY, 0, 0.0)

    def land() -> State:
        run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.monotonic_ns() % 1_000_000:06d}"
        volume, path = row_volume(raw), layer_path(root, f"ingest_log/run={run_id}")
        write_parquet(volume, path)
        return land_bronze(raw, root, volume=raw.sparkSession.read.schema(volume.schema).parquet(path))

    return _stage(raw.sparkSession, root, "bronze", land)


def run_silver(spark: SparkSession, root: str, on_error: str = "null", known: State | None = None) -> StageResult:
    """Type and clean bronze into silver; skipped when bronze is absent."""

    def build() -> State | None:
        state = known or read_state(spark, root)
        bronze = read_layer(spark, root, state, "bronze", RATE_OBSERVATIONS)
        if bronze is not None:
            write_parquet(quarantine_rows(bronze), layer_path(root, "quarantine/silver"))
        return build_silver(spark, root, state, on_error=on_error)

    return _stage(spark, root, "silver", build)


def run_gold(spark: SparkSession, root: str, on_error: str = "null", known: State | None = None) -> StageResult:
    """Previous value and change from silver into gold; skipped when silver is absent."""
    return _stage(spark, root, "gold", lambda: build_gold(spark, root, known, on_error=on_error))


def read_bronze(spark: SparkSession, root: str) -> DataFrame | None:
    return read_layer(spark, root, read_state(spark, root), "bronze", RATE_OBSERVATIONS)


def read_silver(spark: SparkSession, root: str) -> DataFrame | None:
    return read_layer(spark, root, read_state(spark, root), "silver", SILVER_SCHEMA)


def read_gold(spark: SparkSession, root: str) -> DataFrame | None:
    return read_layer(spark, root, read_state(spark, root), "gold", GOLD_SCHEMA)


STAGES = ("bronze", "silver", "gold")


def run_stages(
    spark: SparkSession,
    root: str,
    raw: DataFrame | None = None,
    stages: Sequence[str] = STAGES,
    on_error: str = "null",
) -> list[StageResult]:
    """Run the given stages in order, stopping at the first one not ``ok``.

    ``raw`` (the fetched rows) is needed only when bronze runs. Any single
    stage can run alone against layers an earlier run left under ``root``.
    """
    results: list[StageResult] = []
    for stage in STAGES:
        if stage not in stages:
            continue
        if stage == "bronze":
            if raw is None:
                raise ValueError("the bronze stage needs the fetched rows")
            r = run_bronze(raw, root)
        elif stage == "silver":
            r = run_silver(spark, root, on_error, results[-1].state if results else None)
        else:
            r = run_gold(spark, root, on_error, results[-1].state if results else None)
        results.append(r)
        if r.status != OK:
            break
    return results


def status_frame(spark: SparkSession, results: Sequence[StageResult]) -> DataFrame:
    return spark.createDataFrame([(r.stage, r.status, r.rows, float(r.seconds)) for r in results], STATUS_SCHEMA)


def run_all(spark: SparkSession, raw: DataFrame, root: str, on_error: str = "null") -> tuple[DataFrame | None, DataFrame]:
    """The whole run: returns gold as stored (``None`` if not reached) and the status table."""
    results = run_stages(spark, root, raw, STAGES, on_error)
    done = results[-1].stage == "gold" and results[-1].status == OK
    status = status_frame(spark, results)
    run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.monotonic_ns() % 1_000_000:06d}"
    write_parquet(status.coalesce(1), layer_path(root, f"run_status/run={run_id}"))
    return (read_gold(spark, root) if done else None), status


# Table-level jobs ------------------------------------------------------------


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed from the raw table, nothing written: what reports start from."""
    return silver(bronze_state(read_table(spark, tables_dir, "rate_observations")))


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows computed from the raw table, nothing written."""
    return gold(silver_rows(spark, tables_dir))


def stored_layers(spark: SparkSession, tables_dir: str, last: str) -> str:
    """Run the stages up to ``last`` over the raw table; returns the root of the layers."""
    root = new_run_dir(spark, last)
    raw = read_table(spark, tables_dir, "rate_observations")
    results = run_stages(spark, root, raw, STAGES[: STAGES.index(last) + 1])
    if results[-1].status == FAILED:
        raise RuntimeError(f"{results[-1].stage} stage failed: {results[-1].error}")
    return root


def stored_rows(spark: SparkSession, root: str, folder: str, schema: T.StructType) -> DataFrame:
    """What a stage set aside under ``folder``; no rows when it was skipped."""
    return _or_empty(read_parquet_or_none(spark, layer_path(root, folder), schema), spark, schema)


def _or_empty(stored: DataFrame | None, spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A layer as stored; no rows when its stage was skipped."""
    return spark.createDataFrame([], schema) if stored is None else stored


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every fetched answer in bronze and return bronze as stored."""
    return _or_empty(read_bronze(spark, stored_layers(spark, tables_dir, "bronze")), spark, RATE_OBSERVATIONS)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and clean bronze into silver and return silver as stored."""
    return _or_empty(read_silver(spark, stored_layers(spark, tables_dir, "silver")), spark, SILVER_SCHEMA)


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous value and two-place change per series, as stored in gold."""
    return _or_empty(read_gold(spark, stored_layers(spark, tables_dir, "gold")), spark, GOLD_SCHEMA)


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold written in order; returns gold as stored."""
    root = new_run_dir(spark, "medallion")
    gold_df, status = run_all(spark, read_table(spark, tables_dir, "rate_observations"), root)
    if gold_df is None:
        failed = [r for r in status.collect() if r.status != OK]
        raise RuntimeError(f"run stopped: {failed}")
    return gold_df


BRONZE_INGEST_SQL = sql.with_ctes(sql.bronze_cte()) + "SELECT * FROM bronze"
SILVER_CLEAN_SQL = sql.with_ctes(sql.bronze_cte(), sql.silver_cte()) + "SELECT * FROM silver"
GOLD_FEATURES_SQL = sql.LAYERS + "SELECT * FROM gold"
MEDALLION_RUN_SQL = GOLD_FEATURES_SQL
