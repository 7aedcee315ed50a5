import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import normalised
from ratelake.operators.windows import day_bucket, hour_bucket, with_previous, with_ranges, year_bucket
from ratelake.sources.storage import stored


def made_up_rows(seed: int, n: int = 400):
    """Random rows with NULL times, NULL values, repeated times and empty buckets."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c"])
        day = rnd.choice([0, 0, 1, 3, 4, 9, 10, 30])  # gaps leave whole buckets empty
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(days=day, hours=rnd.randint(0, 23))
        value = None if rnd.random() < 0.1 else float(rnd.randint(0, 5))
        rows.append((key, ts, i, value))
    return rows


def plain_lag(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("prev_value", F.lag("value").over(w))


def test_bucketed_lag_equals_plain_lag(spark):
    for seed in range(3):
        df = spark.createDataFrame(made_up_rows(seed), "k string, ts timestamp_ntz, id long, value double")
        order = ["ts", "id", "value"]
        for keys, bucket in ((["k"], day_bucket("ts")), ([], hour_bucket("ts")), (["k"], year_bucket("ts"))):
            want = normalised(tuple(r) for r in plain_lag(df, keys, order).collect())
            got = normalised(tuple(r) for r in with_previous(df, keys, order, bucket=bucket).collect())
            assert got == want


def test_result_ignores_input_order_and_partitioning(spark):
    rows = made_up_rows(7)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long, value double")
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(5)
    a = normalised(tuple(r) for r in with_previous(df, ["k"], ["ts", "id"], bucket=day_bucket("ts")).collect())
    b = normalised(tuple(r) for r in with_previous(shuffled, ["k"], ["ts", "id"], bucket=day_bucket("ts")).collect())
    assert a == b


def test_null_predecessor_is_passed_on(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0)], "k string, t int, value double")
    got = [r.prev_value for r in with_previous(df, ["k"], ["t"]).orderBy("t").collect()]
    assert got == [None, 1.0, None]


def test_ranges_grow_with_the_rows_and_split_a_burst(spark):
    """A third of the rows share one time; the ranges still hold similar numbers of rows."""
    order = ["ts", "id", "value"]
    burst = F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") % 997)
    value = F.when(F.col("id") % 11 > 0, (F.col("id") % 7).cast("double"))
    df = spark.range(6000).select("id", burst.alias("ts"), value.alias("value"))
    sizes = {}
    for rows in (500, 2000):
        ranged = stored(with_ranges(df, order, rows), "ranges-test")
        sizes[rows] = [r["count"] for r in ranged.groupBy("range").count().collect()]
        got = with_previous(ranged, [], order, bucket=F.col("range")).drop("range")
        assert normalised(map(tuple, got.collect())) == normalised(map(tuple, plain_lag(df, [], order).collect()))
    assert len(sizes[500]) > 2 * len(sizes[2000]) > 4
    assert max(sizes[500]) < 1000
