import datetime as dt
import os

import pytest

from oracle import normalised
from ratelake.operators.readback import compare
from ratelake.plans import medallion
from ratelake.plans.layers import GOLD_SCHEMA
from ratelake.sources.storage import export_csv, read_csv, write_parquet
from ratelake.sources.tables import RATE_OBSERVATIONS

UTC = dt.timezone.utc


def made_up_gold(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0, 0.0, 0.0), ("A", None, float("nan"), None, None),
            ("B", dt.date(2024, 1, 2), 2.5, 2.0, 25.0), ("B", dt.date(2024, 1, 2), 2.5, 2.0, 25.0)]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_overwrite_twice_equals_once_and_partitioned(spark, scratch):
    g = made_up_gold(spark)
    for parts in (None, ["series_code"]):
        path = os.path.join(scratch, f"gold-{bool(parts)}")
        write_parquet(spark.createDataFrame([("X", None, 9.0, 9.0, 9.0)], GOLD_SCHEMA), path, partition_by=parts)
        write_parquet(g, path, partition_by=parts)
        write_parquet(g, path, partition_by=parts)
        stored = spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_SCHEMA.fieldNames())
        assert compare(g, stored).same


def test_csv_round_trip_keeps_null_and_nan_apart(spark, scratch):
    g = made_up_gold(spark)
    path = os.path.join(scratch, "gold.csv")
    export_csv(g, path)
    export_csv(g, path)
    assert compare(g, read_csv(spark, path, GOLD_SCHEMA)).same
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(GOLD_SCHEMA.fieldNames())


def test_readback_detects_a_difference(spark):
    g = made_up_gold(spark)
    assert not compare(g, g.limit(3)).same
    assert compare(g, g.orderBy("value")).same


def test_run_statuses_stop_at_first_problem(spark, scratch):
    root = os.path.join(scratch, "run")
    first = spark.createDataFrame(
        [(1, "A", "01-01-2024", "1.0", dt.datetime(2024, 1, 2, tzinfo=UTC))], RATE_OBSERVATIONS
    )
    gold_df, status = medallion.run_all(spark, first, root)
    assert [r.status for r in status.collect()] == ["ok", "ok", "ok"] and gold_df.count() == 1
    before = normalised(tuple(r) for r in medallion.read_bronze(spark, root).collect())
    _, status = medallion.run_all(spark, spark.createDataFrame([], RATE_OBSERVATIONS), root)
    assert [(r.stage, r.status) for r in status.collect()] == [("bronze", "skipped_empty")]
    assert normalised(tuple(r) for r in medallion.read_bronze(spark, root).collect()) == before
    other = os.path.join(scratch, "other")
    results = medallion.run_stages(spark, other, stages=["silver", "gold"])
    assert [(r.stage, r.status) for r in results] == [("silver", "skipped_missing_input")]


def test_bronze_keeps_days_that_an_answer_does_not_carry(spark, scratch):
    root = os.path.join(scratch, "bronze")
    a = spark.createDataFrame(
        [(1, "A", "01-01-2024", "1.0", dt.datetime(2024, 1, 2, tzinfo=UTC)),
         (1, "B", "01-01-2024", "7.0", dt.datetime(2024, 1, 2, tzinfo=UTC))], RATE_OBSERVATIONS)
    b = spark.createDataFrame([(2, "A", "02-01-2024", "2.0", dt.datetime(2024, 1, 3, tzinfo=UTC))], RATE_OBSERVATIONS)
    medallion.run_bronze(a, root)
    medallion.run_bronze(b, root)
    got = sorted((r.series_code, r.Tarih) for r in medallion.read_bronze(spark, root).collect())
    assert got == [("A", "01-01-2024"), ("A", "02-01-2024"), ("B", "01-01-2024")]
