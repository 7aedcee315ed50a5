"""Withdrawing faulty answers after the fact.

The withdrawn requests are recorded under the root, and every later run leaves them out. The
answers that they had replaced come back into force, so the caller must have kept all raw
answers, as ``fetching`` does under ``landing``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.bronze import bronze_state
from ratelake.plans.layers import GOLD_SCHEMA
from ratelake.plans.medallion import WITHDRAWN, build_gold, build_silver, not_withdrawn, run_all
from ratelake.sources.state import commit, read_layer, read_state, write_side
from ratelake.sources.storage import layer_path, new_run_dir, write_parquet
from ratelake.sources.tables import RATE_OBSERVATIONS, read_table


def day_figures(gold: DataFrame, prefix: str) -> DataFrame:
    """Value and change of each series and day; the last row in gold order if a day has several."""
    # Of equal values all but the first follow their own like.
    last = F.max_by(F.struct("value", "change_pct"), F.struct("value", F.col("value") == F.col("prev_value")))
    days = gold.where("obs_date is not null").groupBy("series_code", "obs_date").agg(last.alias("_last"))
    return days.select("series_code", "obs_date", F.col("_last.value").alias(f"{prefix}_value"), F.col("_last.change_pct").alias(f"{prefix}_change_pct"))


def withdraw(spark: SparkSession, root: str, request_ids: DataFrame, answers: DataFrame) -> DataFrame:
    """Withdraw the answers to ``request_ids`` (request_id) and rebuild the series they touched.

    ``answers`` holds all raw rows ever delivered. Returns the restated figures: a row per series
    and day that only the old or only the new gold has, or whose value or change differs.
    """
    gone = request_ids.select("request_id").distinct()
    series = {r.series_code for r in answers.join(gone, "request_id", "left_semi").select("series_code").distinct().collect() if r.series_code}
    report = layer_path(root, f"restated/{uuid.uuid4().hex}")
    before, after = layer_path(report, "before"), layer_path(report, "changes")

    def figures(prefix: str) -> DataFrame:
        gold = read_layer(spark, root, read_state(spark, root), "gold", GOLD_SCHEMA, only=series)
        return day_figures(spark.createDataFrame([], GOLD_SCHEMA) if gold is None else gold, prefix)

    write_parquet(figures("old"), before)
    gone.write.mode("append").parquet(layer_path(root, WITHDRAWN))
    if series:
        state = read_state(spark, root)
        kept = not_withdrawn(answers.select(*RATE_OBSERVATIONS.fieldNames()).where(F.col("series_code").isin(series)), root)
        write_side(bronze_state(kept), root, state, "bronze")
        state = commit(spark, root, state, "bronze", series)
        build_gold(spark, root, build_silver(spark, root, state, stale_only=True), stale_only=True)

    both = spark.read.parquet(before).join(figures("new"), ["series_code", "obs_date"], "full_outer")
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_change_pct").eqNullSafe(F.col("new_change_pct"))
    write_parquet(both.where(~same), after)
    return spark.read.parquet(after)


def delivery_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that change when all answers fetched by the morning refresh are withdrawn."""
    raw = read_table(spark, tables_dir, "rate_observations")
    root = new_run_dir(spark, "withdrawal")
    run_all(spark, raw, root)
    requests = read_table(spark, tables_dir, "fetch_requests").where(F.col("requested_by") == "morning_refresh")
    return withdraw(spark, root, requests, raw)
