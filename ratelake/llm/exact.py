"""Exact duplicates of texts, up to runs of white space.

Texts are equal when identical after each run of space, tab, line feed,
vertical tab, form feed and carriage return becomes one space. Of equal texts
the row with the smallest doc_id stays.

A text copied very often would send all its rows to one task. So the digests
are split first: a Misra-Gries sketch finds the frequent ones in one pass, exact
counts verify them, and their few winners are broadcast, so rows of frequent
texts are settled where they lie. The remaining digests are shuffled; the
sketch's error bound keeps each of their groups small.

Odd rows: NULL counts as the empty text. NULL ids never win against an id. Rows
that repeat both id and text each get a row and are all marked as kept; ``kept_rows``
returns one of them. Extra columns are ignored, and ``kept_rows`` passes them on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.store import settled

#: Frequent digests handled apart, which also bounds what is broadcast, and the
#: digests a sketch tracks. One seen in over 1 / TRACKED of the rows is found.
FREQUENT = 1000
TRACKED = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space runs as one space, in lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def duplicate_groups(docs: DataFrame, frequent: int = FREQUENT, tracked: int = TRACKED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id (the doc_id that
    stays), group_size, kept and text_sha256."""
    marked = settled(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")), "digests")
    sketch = marked.agg(F.expr(f"approx_top_k(xxhash64(text_sha256), {frequent}, {tracked})").alias("top"))
    suspects = sketch.select(F.explode("top.item").alias("key"))
    size = {"keep_id": F.min("doc_id"), "group_size": F.count("*")}
    counted = marked.join(F.broadcast(suspects), F.xxhash64("text_sha256") == suspects.key, "left_semi").groupBy("text_sha256")
    winners = settled(counted.agg(*(v.alias(k) for k, v in size.items())), "winners")

    common = marked.join(F.broadcast(winners), "text_sha256")
    rest = marked.join(F.broadcast(winners), "text_sha256", "left_anti")
    rest = rest.withColumns({k: v.over(Window.partitionBy("text_sha256")) for k, v in size.items()})
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return common.unionByName(rest).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def kept_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stays = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("stay_id"), "text_sha256").distinct()
    texts = docs.withColumn("digest", text_digest(F.col("text")))
    same = texts.doc_id.eqNullSafe(stays.stay_id) & (texts.digest == stays.text_sha256)
    return texts.join(stays, same, "left_semi").dropDuplicates(["doc_id", "digest"]).drop("digest")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts of each document, and which row stays."""
    return duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
