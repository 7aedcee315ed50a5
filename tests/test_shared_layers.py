"""Full runs, refreshes, failures and withdrawals on one set of layers."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from ratelake.plans import medallion
from ratelake.sources.tables import RATE_OBSERVATIONS

UTC = dt.timezone.utc


def fetched(spark, *rows):
    """Made-up rows of (request, series, day text, value, fetch day)."""
    return spark.createDataFrame([(r, s, d, v, dt.datetime(*day, 7, tzinfo=UTC)) for r, s, d, v, day in rows], RATE_OBSERVATIONS)


def figures(df):
    return sorted(map(tuple, df.collect()), key=str)


JANUARY = (1, "A", "02-01-2024", "1.0", (2024, 1, 3)), (1, "B", "02-01-2024", "7.0", (2024, 1, 3))
LATER = (2, "A", "03-01-2024", "2.0", (2024, 1, 4)), (2, "A", "02-01-2024", "1.6", (2024, 1, 4))


def data_files(root, layer):
    return [f for _, _, names in os.walk(os.path.join(root, layer)) for f in names if f.endswith(".parquet")]


def test_files_follow_the_rows_and_not_the_series(spark, scratch):
    rows = fetched(spark, *[(1, f"S{k}", "02-01-2024", str(k), (2024, 1, 3)) for k in range(300)])
    assert medallion.run_all(spark, rows.coalesce(1), scratch)[0].count() == 300
    assert all(len(data_files(scratch, layer)) <= 100 for layer in medallion.STAGES)


def test_a_full_run_lists_its_series_from_the_ingest_log(spark, scratch, monkeypatch):
    listed, land = [], medallion.land_bronze

    def noted(raw, root, state=None, volume=None):
        listed.extend(sorted(r.series_code for r in volume.collect()))
        return land(raw, root, state, volume)

    monkeypatch.setattr(medallion, "land_bronze", noted)
    medallion.run_bronze(fetched(spark, *JANUARY), scratch)
    assert listed == ["A", "B"] and medallion.read_bronze(spark, scratch).count() == 2
