"""Small cases with the answers worked out by hand."""

import datetime as dt
import statistics

import pytest
from ratelake.plans.layers import SILVER_SCHEMA, gold, silver
from ratelake.operators.bronze import bronze_state
from ratelake.plans.reports import gold_diff_between
from ratelake.sources.tables import RATE_OBSERVATIONS

D = dt.date


def at(day, hour=6):
    return dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc)


def made_up_deliveries(spark):
    """Three deliveries, the first two on one day; the last one is replayed."""
    rows = [
        (1, "A", "01-01-2024", "1", at(1)),
        (1, "A", "02-01-2024", None, at(1)),
        (2, "A", "01-01-2024", "1", at(1, 9)),
        (2, "A", "03-01-2024", "NaN", at(1, 9)),
        (3, "A", "01-01-2024", "3", at(5)),
        (3, "A", "01-01-2024", "3", at(5)),
        (3, "A", "02-01-2024", "2", at(5)),
        (3, "B", None, "7", at(5)),
    ]
    return spark.createDataFrame(rows, RATE_OBSERVATIONS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_gold_diff_lists_series_without_dates(spark):
    raw = made_up_deliveries(spark)
    before, after = (gold(silver(bronze_state(r))) for r in (raw.where("request_id < 3"), raw))
    assert rows_of(gold_diff_between(before, after)) == [("A", 1, 0, 1), ("B", 0, 0, 0)]


def test_change_from_an_infinite_rate_is_zero(spark):
    s = spark.createDataFrame([("A", D(2024, 1, 1), float("inf")), ("A", D(2024, 1, 2), 5.0)], SILVER_SCHEMA)
    last = gold(s).orderBy("obs_date").collect()[1]
    assert (last.prev_value, last.change_pct) == (float("inf"), 0.0)
