"""Property checks of the text readers against an independent Python statement of the rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.functions.values import parse_day_first, read_double

NUMBER = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*")
NAN = re.compile(r"\s*NaN\s*")


def expected_double(text):
    if text is None:
        return None
    if NUMBER.fullmatch(text):
        return float(text.strip())
    if NAN.fullmatch(text):
        return "nan"
    return None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        return None


number_like = st.text(alphabet="0123456789.,eE+- NaN\t", max_size=12)
date_like = st.builds(
    lambda d, m, y, sep: f"{d:02d}{sep}{m:02d}{sep}{y:04d}",
    st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030), st.sampled_from(["-", "-", ".", "/"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(number_like, st.none()), min_size=50, max_size=200))
def test_read_double_agrees_with_rule(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(read_double("x")).collect()]
    for text, value in zip(texts, got):
        want = expected_double(text)
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(date_like, st.text(max_size=12), st.none()), min_size=50, max_size=200))
def test_parse_day_first_agrees_with_rule(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(parse_day_first("x")).collect()]
    assert got == [expected_date(t) for t in texts]
