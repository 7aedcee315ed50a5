"""From raw documents to token ids, in five stages.

1. ``language``: drop texts in no known language.
2. ``exact``: keep one of equal texts.
3. ``near``: keep one of each group of near duplicates.
4. ``benchmark``: drop texts that contain benchmark questions.
5. ``tokens``: encode what is left.

Each stage takes (spark, docs, tables) and returns a table; all but the last
return the columns of ``documents``. ``run`` stores each stage's result as Parquet
in the cluster's shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.llm.bpe import default_tokenizer, encode_texts
from ratelake.llm.exact import kept_rows
from ratelake.llm.languages import in_known_language
from ratelake.llm.leaks import without_leaks
from ratelake.llm.simhash import one_per_group
from ratelake.llm.store import settled


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return in_known_language(docs)


def exact_copies_removed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return kept_rows(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return one_per_group(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact", exact_copies_removed),
    ("near", near_copies_removed),
    ("benchmark", benchmark_removed),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables), f"corpus-{name}")
    return docs
