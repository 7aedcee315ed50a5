import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratelake.functions.values import parse_day_first, pct_change, read_double, round_half_up, utc_date


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_read_double_keeps_nan_apart_from_null(spark):
    texts = ["1.5", " 4.1221", "3.667  ", "NaN", " NaN ", "nan", "1,5", "1.234.567,89", "", "-", "ND", "null",
             None, "3.954000E+00", "+2", "-0.5", "5.", ".5", "1e-3"]
    got = [r[0] for r in one_col(spark, texts).select(read_double("x")).collect()]
    want = [1.5, 4.1221, 3.667, "nan", "nan", None, None, None, None, None, None, None,
            None, 3.954, 2.0, -0.5, None, None, 0.001]
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == w


def test_parse_day_first_is_strict(spark):
    texts = ["29-02-2024", "31-02-2024", "1-2-2024", " 01-02-2024", "01-02-2024T00:00:00", "2024-01-02",
             "01.02.2024", None, "30-02-2020", "31-12-2025"]
    got = [r[0] for r in one_col(spark, texts).select(parse_day_first("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, None, dt.date(2025, 12, 31)]


def test_raise_modes_fail_on_bad_input(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["01-01-2024", "1-1-2024"]).select(parse_day_first("x", "raise")).collect()
    with pytest.raises(PySparkException):
        one_col(spark, ["1.0", "1,0"]).select(read_double("x", "raise")).collect()
    # NULL is not an error in raise mode.
    assert one_col(spark, ["01-01-2024", None]).select(parse_day_first("x", "raise")).count() == 2


def test_pct_change_null_on_zero_or_missing(spark):
    df = spark.createDataFrame([(10.0, 8.0), (5.0, 0.0), (None, 1.0), (1.0, None), (float("nan"), 2.0)], "v double, p double")
    got = [r[0] for r in df.select(pct_change("v", "p")).collect()]
    assert got[0] == 25.0 and got[1] is None and got[2] is None and got[3] is None and math.isnan(got[4])
    with pytest.raises(PySparkException):
        df.select(pct_change("v", "p", "raise")).collect()


def test_round_half_up_on_decimal_text(spark):
    df = one_col(spark, [1.005, -0.125, 1.255, -0.001, float("inf"), None], "double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:4] == [1.01, -0.13, 1.26, 0.0]
    assert got[4] == float("inf") and got[5] is None


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Istanbul")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
        assert df.select(F.to_date("t")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
