"""Command line: the whole layer run or single stages, and the morning refresh.

    python -m ratelake run --tables DIR --root ROOT [--stage bronze --stage silver ...]
    python -m ratelake refresh --root ROOT --rows PATH
    python -m ratelake fetch --root ROOT --tables DIR --with MODULE:FUNCTION

``run`` prints one status line per stage and exits non-zero when a stage
fails; a skipped stage (empty fetch, absent input) exits zero. ``refresh``
merges the raw rows at PATH (a Parquet folder of fetched rows) into the
layers under ROOT as the next batch. ``fetch`` sends the requests in DIR with the
given fetch function and merges the answers in the same way.
"""

from __future__ import annotations

import argparse
import sys
from importlib import import_module

from pyspark.sql import SparkSession

from ratelake.plans import fetching, medallion, refresh
from ratelake.sources.tables import RATE_OBSERVATIONS, read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="bronze, silver and gold in order, or chosen stages")
    run.add_argument("--tables", help="folder holding rate_observations.parquet (needed for bronze)")
    run.add_argument("--root", required=True, help="folder of the layers")
    run.add_argument("--stage", action="append", choices=medallion.STAGES, help="stage to run; repeatable")
    run.add_argument("--on-error", default="null", choices=["null", "raise"])
    ref = sub.add_parser("refresh", help="merge newly fetched rows into the layers")
    ref.add_argument("--root", required=True)
    ref.add_argument("--rows", required=True, help="Parquet folder of fetched raw rows")
    get = sub.add_parser("fetch", help="send requests and merge the answers into the layers")
    get.add_argument("--root", required=True)
    get.add_argument("--tables", required=True, help="folder holding fetch_requests and series_catalog")
    get.add_argument("--with", dest="fetch", required=True, metavar="MODULE:FUNCTION", help="the fetch function")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ratelake").getOrCreate()
    if args.command == "run":
        stages = args.stage or list(medallion.STAGES)
        raw = read_table(spark, args.tables, "rate_observations") if "bronze" in stages else None
        results = medallion.run_stages(spark, args.root, raw, stages, args.on_error)
        for r in results:
            print(f"{r.stage}\t{r.status}\t{r.rows}\t{r.seconds:.3f}" + (f"\t{r.error}" if r.error else ""))
        return 1 if any(r.status == medallion.FAILED for r in results) else 0
    if args.command == "fetch":
        module, function = args.fetch.split(":")
        requests, catalog = (read_table(spark, args.tables, t) for t in ("fetch_requests", "series_catalog"))
        report = fetching.fetch_and_refresh(spark, args.root, requests, catalog, getattr(import_module(module), function))
        for r in report.groupBy("status").agg({"rows": "sum", "*": "count"}).toLocalIterator():
            print(*r, sep="\t")
        return 0
    rows = spark.read.schema(RATE_OBSERVATIONS).parquet(args.rows)
    print(refresh.morning_refresh(spark, args.root, rows))
    return 0


if __name__ == "__main__":
    sys.exit(main())
