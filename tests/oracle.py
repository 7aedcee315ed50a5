"""Compare a Spark result with a DuckDB statement over the same tables.

Rows are compared as multisets after normalising each value to text:
NULL and NaN stay distinct, doubles compare exactly, and timestamps are
compared as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, statement: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    rel = con.sql(statement)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v + 0.0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    return str(v)


def normalised(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, tables_dir: str, statement: str):
    cols, expected = duck_rows(tables_dir, statement)
    assert df.columns == cols
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(expected)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:5]
