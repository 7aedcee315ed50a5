"""Declared schemas of the raw tables and a reader that enforces them.

The raw tables are what the rate service delivered, stored untouched:

* ``rate_observations``: one row per delivered (series, day) of a
  row-format request; dates and values are still text.
* ``rate_wide``: the client's wide frame, one column per series.
* ``service_responses``: raw HTTP answers to JSON-format requests.
* ``fetch_requests``: what was asked for.
* ``series_catalog``: the listed series.

Reading with a declared schema (instead of trusting a footer) keeps every
job's input contract explicit; a column of the wrong type fails at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight series columns of a client frame, in frame order.
FRAME_SERIES_COLUMNS = (
    "XR_D_USD_S",
    "XR_D_USD_A",
    "XR_D_EUR_S",
    "XR_D_EUR_A",
    "XR_D_GBP_S",
    "XR_D_CHF_S",
    "XR_D_JPY_S",
    "XR_D_BSK_S",
)

# The most requested series, the USD selling rate, as a frame column.
USD_SELLING_COLUMN = "XR_D_USD_S"

RATE_OBSERVATIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("Tarih", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RATE_WIDE = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("Tarih", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FRAME_SERIES_COLUMNS]
    + [T.StructField("UNIXTIME", T.LongType())]
)

SERVICE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("series_codes", T.ArrayType(T.StringType())),
        T.StructField("startdate", T.StringType()),
        T.StructField("enddate", T.StringType()),
    ]
)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_kind", T.StringType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("data_group", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "rate_observations": RATE_OBSERVATIONS,
    "rate_wide": RATE_WIDE,
    "service_responses": SERVICE_RESPONSES,
    "fetch_requests": FETCH_REQUESTS,
    "series_catalog": SERIES_CATALOG,
    "events": EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Column pruning and filters still reach the Parquet scan; the declared
    schema only fixes names and types.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
