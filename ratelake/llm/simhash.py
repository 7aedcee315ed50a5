"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits. Each is 1 if it is set in over half of the 64-bit
hashes of the text's word shingles. Texts whose fingerprints differ in at most
``distance`` bits are linked, and links chain into groups.

Links are found by multi-index hashing. A fingerprint is cut into segments. If
two fingerprints differ in d bits, some segment differs in at most
d / segments bits. So each fingerprint looks up, segment by segment, every value
in a small Hamming ball around its own, and only fingerprints that share a
looked-up value have their complete distance checked.

Only distinct fingerprints are compared, so exact copies cost one counter.
Fingerprints that meet at one value are searched outwards from a start, each
step comparing only with those not yet reached. A dense group of thousands
therefore yields one link per member and never all its pairs.

Odd rows: NULL counts as empty. Texts without words have fingerprint zero and
are linked like any other. Repeated rows each get a row. NULL ids are kept and
count as larger than any other when a group is named. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratelake.llm.components import connected_components
from ratelake.llm.store import settled

SHINGLE = 3
DISTANCE = 3
SEGMENTS = 2
SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 15


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of one text in UTF-8."""
    words = WORD.findall(text.translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    first, last = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for c in range(0, len(first), CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first[c : c + CHUNK], last[c : c + CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_key, bits) of each row: a hash of the text, and the
    fingerprint as a signed long."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], names=["doc_id", "text_key", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return texts.mapInArrow(take, "doc_id long, text_key long, bits long")


def _lookups(bits: DataFrame, distance: int, segments: int) -> DataFrame:
    """(segment, value, near, bits): the values each fingerprint looks up, which
    are its own (near = 0) and those within distance / segments bits."""
    edges = [64 * s // segments for s in range(segments + 1)]
    balls = []
    for s, (low, high) in enumerate(zip(edges, edges[1:])):
        own = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        flips = [sum(1 << b for b in c) for r in range(1, distance // segments + 1) for c in combinations(range(high - low), r)]
        masks = F.array(*(F.lit(m).cast("long") for m in [0, *flips]))
        balls.append(F.transform(masks, _looked_up(s, own)))
    return bits.select("bits", F.explode(F.concat(*balls)).alias("at")).select("at.*", "bits")


def _looked_up(segment: int, own: Column):
    return lambda mask: F.struct(
        F.lit(segment).alias("segment"), own.bitwiseXOR(mask).alias("value"), (mask != 0).alias("near")
    )


def _reach(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join fingerprints within ``distance`` bits, one per fingerprint
    reached. Each step compares with those not reached yet."""
    left = values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            close = np.bitwise_count(left ^ at) <= distance
            if close.any():
                reached = left[close]
                yield from ((int(at), int(x)) for x in reached)
                front.extend(reached)
                left = left[~close]


def _verifier(distance: int):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(rows.segment) != 0) | (np.diff(rows.value) != 0)]))
            held = rows.iloc[new[-1] :]
            yield _links(rows.bits.to_numpy(), new, distance)
        if held is not None:
            yield _links(held.bits.to_numpy(), np.array([0, len(held)]), distance)

    return verify


def _links(bits: np.ndarray, bounds: np.ndarray, distance: int) -> pd.DataFrame:
    found = []
    several = np.flatnonzero(np.diff(bounds) > 1)
    for k in several:
        found.extend(_reach(bits[bounds[k] : bounds[k + 1]], distance))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint in 16 lowercase hex
    digits, and component_id, the smallest doc_id its links can reach."""
    named = _rooted(docs, shingle, distance, segments)
    # Stored, so that Spark can split a very large group over several tasks of the join.
    names = settled(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "groups")
    return named.join(names, "root").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def _rooted(docs: DataFrame, shingle: int, distance: int, segments: int) -> DataFrame:
    """(doc_id, text_key, bits, root) of each row; linked rows share a root."""
    marked = settled(fingerprints(docs, shingle), "fingerprints")
    # Few bytes that become many rows: a fixed number of partitions keeps all cores busy.
    # They are dealt in turn, as Spark would drop a second shuffle by the same column.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tried = _lookups(marked.select("bits").distinct().repartition(spread), distance, segments)
    # A value matters only where some fingerprint has it and another looks it up.
    shared = tried.groupBy("segment", "value").agg(F.count("*").alias("n"), F.min("near").alias("near")).where("n > 1 and not near")
    meeting = tried.join(shared.select("segment", "value"), ["segment", "value"], "left_semi").select("segment", "value", "bits")
    sorted_by_value = meeting.repartition("segment", "value").sortWithinPartitions("segment", "value", "bits")
    roots = connected_components(sorted_by_value.mapInPandas(_verifier(distance), "a long, b long"))
    return marked.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Keep of each group the document with the smallest doc_id, NULL ids last.

    Rows that repeat both its id and its text are the same document and stay
    with it; exact de-duplication removes those.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = _rooted(docs, shingle, distance, segments).groupBy("root").agg(F.min(order).alias("first")).select("first.*")
    same = docs.doc_id.eqNullSafe(first.doc_id) & (F.xxhash64(docs.text) == first.text_key)
    return docs.join(first, same, "left_semi")
