"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts anywhere
else (same text or another) is removed, as a suffix array of the whole
corpus would find. The corpus is parsed the prefix-free way instead, so that
repetitive text costs little:

1. A rolling hash picks triggers: each ``length``-byte window is owned by the
   smallest hash of the ``trigger``-byte strings in it. Windows in a row with
   the same trigger form a phrase. Equal windows have equal triggers at equal
   distances, wherever they stand.
2. Phrases are counted by trigger. A trigger seen once ends the matter: none
   of its windows repeats. If all phrases of a trigger are the same text, all
   their windows repeat.
3. What is left goes into a dictionary of distinct phrases. Their suffixes are
   compared in blocks of neighbouring windows, then one by one, each time
   dropping what is unique and settling what is wholly equal.
4. The verdict on each dictionary phrase goes back to every place it stands.

A suffix is ordered only as far as the first ``length`` bytes and only into
equal or different, which is all the removal needs. No step holds more than
one text, and counts are combined before each shuffle, so a passage shared by
a third of all texts stays a few counters.

Odd rows: NULL and empty texts, and texts shorter than ``length``, keep all
their bytes. Repeated rows are texts of their own, so they repeat each other.
Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.store import settled

LENGTH = 200
TRIGGER = 64
BLOCK = 8
#: Windows hashed at a time, which bounds memory for texts of any length.
SEGMENT = 1 << 18
#: A run of windows travels as one number: its start, then its size in these low bits.
MARK_BITS = 20
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            pair.append(np.multiply.accumulate(p))
        _powers[base] = (pair[0], pair[1])
    return _powers[base]


def _byte_codes() -> np.ndarray:
    """An odd 64-bit code for each byte value (splitmix64 of the value)."""
    z = (np.arange(1, 257, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))) | np.uint64(1)


CODES = _byte_codes()


class RollingHash:
    """64-bit polynomial hashes of any substring of one text, by prefix sums."""

    def __init__(self, data: np.ndarray, base: int):
        power, self.inverse = _powers_of(base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return (h ^ (h >> np.uint64(32))).view(np.int64)

    def every(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n]


def _window_minimum(v: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, from running minima of blocks."""
    top = np.full(-len(v) % size, np.iinfo(np.uint64).max, np.uint64)
    blocks = np.concatenate([v, top]).reshape(-1, size)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(v) - size + 1
    return np.minimum(right[:n], left[size - 1 : size - 1 + n])


def phrases(data: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Cut one text into phrases: first window, number of windows, distance to
    the trigger, hash of the trigger, hash of all the phrase's windows cover."""
    first = RollingHash(data, BASES[0])
    second = RollingHash(data, BASES[1])
    grams = first.every(trigger)
    low = np.uint64((1 << 24) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (_window_minimum(ranked, length - trigger + 1) & low).astype(np.int64)
    cut = np.flatnonzero(np.diff(at)) + 1
    start = np.concatenate([[0], cut])
    end = np.concatenate([cut, [len(at)]])
    key = first.of(at[start], at[start] + trigger)
    return start, end - start, at[start] - start, key, second.of(start, end - 1 + length)


PHRASE_FIELDS = "doc_id long, text_hash int, start long, n int, gap int, key long, whole long"
PHRASE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int64()), ("n", pa.int32())]
    + [("gap", pa.int32()), ("key", pa.int64()), ("whole", pa.int64())]
)


def _cutter(length: int, trigger: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, parts, held = batch.column(0).to_pylist(), batch.column(1).to_pylist(), [], 0
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for s in range(0, len(data) - length + 1, SEGMENT):
                    start, *rest = phrases(data[s : s + SEGMENT + length - 1], length, trigger)
                    parts.append((np.full(len(start), row), start + s, *rest))
                    held += len(start)
                    if held > 200_000:
                        yield _phrase_batch(ids, hashes, parts)
                        parts, held = [], 0
            if parts:
                yield _phrase_batch(ids, hashes, parts)

    return cut


def _phrase_batch(ids: list, hashes: list, parts: list) -> pa.RecordBatch:
    row, *columns = (np.concatenate(c) for c in zip(*parts, strict=True))
    taken = [pa.array(ids, pa.int64()).take(pa.array(row)), pa.array(hashes, pa.int32()).take(pa.array(row))]
    arrays = taken + [pa.array(c, f.type) for c, f in zip(columns, list(PHRASE_SCHEMA)[2:], strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=PHRASE_SCHEMA)


def _settle(rows: DataFrame, weight: Column) -> DataFrame:
    """Keep rows whose key occurs more than once; ``same`` tells whether all
    rows of the key cover the same text.

    The counts are stored first: Spark can then split a key with very many rows
    over several tasks of the join, which it can't right above an aggregate."""
    seen = rows.groupBy("key").agg(F.sum(weight).alias("seen"), F.min("whole").alias("lo"), F.max("whole").alias("hi"))
    seen = seen.where("seen > 1").select("key", (F.col("lo") == F.col("hi")).alias("same"))
    return rows.join(settled(seen, "repeated-keys"), "key")


def _slicer(length: int):
    """Dictionary phrases of each text, as the bytes their windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("phrase", "whole_text", "n", "gap", "copies", "body")}
            for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_buffer()
                for p in wanted.as_py():
                    out["phrase"].append(p["key"])
                    out["whole_text"].append(p["whole"])
                    out["n"].append(p["n"])
                    out["gap"].append(p["gap"])
                    out["copies"].append(p["copies"])
                    out["body"].append(data[p["start"] : p["start"] + p["n"] - 1 + length].to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["phrase"], pa.int64()), pa.array(out["whole_text"], pa.int64()), pa.array(out["n"], pa.int32())]
                + [pa.array(out["gap"], pa.int32()), pa.array(out["copies"], pa.int64()), pa.array(out["body"], pa.binary())],
                names=list(out),
            )

    return cut


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of phrases with about ``SEGMENT`` bytes each, as what hashing needs grows with them."""
    part = np.cumsum(pc.binary_length(batch.column("body")).to_numpy(zero_copy_only=False)) // SEGMENT
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
        yield batch.slice(a, b - a)


PIECE_FIELDS = "phrase long, whole_text long, copies long, first int, n int, key long, whole long"


def _pieces(length: int, block: int):
    """Cut phrases into runs of at most ``block`` windows at equal distances from
    the trigger. The key hashes what all windows of a full run share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            get = dict(zip(batch.schema.names, batch.columns, strict=True))
            bodies = get["body"].to_pylist()
            # All phrases in a row; a substring's hash doesn't depend on its place.
            data = np.frombuffer(b"".join(bodies), np.uint8)
            size = np.fromiter(map(len, bodies), np.int64, len(bodies))
            place, gap = np.cumsum(size) - size, get["gap"].to_numpy()
            if "wanted" in get:
                row = np.repeat(np.arange(len(bodies)), pc.list_value_length(get["wanted"]).to_numpy())
                first, n = (get["wanted"].flatten().field(k).to_numpy() for k in (0, 1))
            else:
                row, first, n = np.arange(len(bodies)), np.zeros(len(bodies), np.int64), get["n"].to_numpy()
            stretch = np.repeat(np.arange(len(n)), n)
            window = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n - first, n)
            run = (gap[row][stretch] - window) // block
            start = np.flatnonzero(np.concatenate([[True], (np.diff(run) != 0) | (np.diff(stretch) != 0)]))
            count, at, row = np.diff(np.append(start, len(window))), window[start], row[stretch[start]]
            shared = place[row] + gap[row] - run[start] * block  # the last window of the full run starts here
            key = RollingHash(data, BASES[0]).of(shared, shared - (block - 1) + length)
            whole = RollingHash(data, BASES[1]).of(place[row] + at, place[row] + at + count - 1 + length)
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [get[k].take(taken) for k in ("phrase", "whole_text", "copies")]
                + [pa.array(c, k) for c, k in ((at, pa.int32()), (count, pa.int32()), (key, pa.int64()), (whole, pa.int64()))],
                names=["phrase", "whole_text", "copies", "first", "n", "key", "whole"],
            )

    return cut


def _merged(start: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows as the disjoint spans of bytes that they cover."""
    order = np.argsort(start)
    begin = start[order]
    end = np.maximum.accumulate((start + n - 1 + length)[order])
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
    return begin[new], end[np.append(new[1:] - 1, len(end) - 1)]


def _remover(length: int, with_text: bool):
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    fields = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(2)
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(marks), 0).to_numpy())])
            packed = marks.flatten().to_numpy()
            start, n = packed >> MARK_BITS, packed & ((1 << MARK_BITS) - 1)
            rows = []
            for text, a, b in zip(batch.column(1), bounds, bounds[1:]):
                data, sha, kept, at, removed, spans = memoryview(text.as_buffer() or b""), hashlib.sha256(), [], 0, 0, 0
                if a < b:
                    begins, ends = _merged(start[a:b], n[a:b], length)
                    removed, spans = int((ends - begins).sum()), len(begins)
                    for begin, end in zip(begins.tolist(), ends.tolist()):
                        kept.append(data[at:begin])
                        at = end
                kept.append(data[at:])
                for part in kept:
                    sha.update(part)
                rows.append((len(data), removed, spans, sha.hexdigest(), b"".join(kept) if with_text else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=fields)

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, trigger: int = TRIGGER, with_text: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and, unless ``with_text`` is false, kept: the remaining bytes in order.

    ``kept`` is binary: a removed span may begin or end inside a character.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("body")
    )
    found = texts.mapInArrow(_cutter(length, trigger), PHRASE_FIELDS)
    parse = _settle(found, F.lit(1))
    # What is settled needs no hashes any more.
    parse = settled(parse.withColumns({c: F.when(~F.col("same"), F.col(c)) for c in ("key", "whole", "gap")}), "parse")
    mixed = parse.where("not same")

    here = F.struct("doc_id", "text_hash", "start", "n", "gap")
    entries = mixed.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(here).alias("at"))
    wanted = entries.groupBy("at.doc_id", "at.text_hash").agg(
        F.collect_list(F.struct("key", "whole", "copies", "at.start", "at.n", "at.gap")).alias("wanted")
    )
    one_each = _with(texts, wanted, "inner").select("body", "wanted")
    dictionary = settled(
        one_each.mapInArrow(_slicer(length), "phrase long, whole_text long, n int, gap int, copies long, body binary")
        .dropDuplicates(["phrase", "whole_text"]),
        "dictionary",
    )

    runs = _settle(dictionary.mapInArrow(_pieces(length, BLOCK), PIECE_FIELDS), F.col("copies"))
    runs = settled(runs.select("phrase", "whole_text", "first", "n", "same"), "suffix-runs")
    open_runs = runs.where("not same").groupBy("phrase", "whole_text").agg(F.collect_list(F.struct("first", "n")).alias("wanted"))
    singles = _settle(dictionary.join(open_runs, ["phrase", "whole_text"]).mapInArrow(_pieces(length, 1), PIECE_FIELDS), F.col("copies"))
    repeated = runs.where("same").drop("same").unionByName(singles.select("phrase", "whole_text", "first", "n")).groupBy("phrase", "whole_text").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    repeated = settled(repeated, "repeated-runs")  # as the counts above: a frequent phrase can be split then

    spread = (
        mixed.join(repeated.withColumnsRenamed({"phrase": "key", "whole_text": "whole"}), ["key", "whole"])
        .select("doc_id", "text_hash", F.col("start").alias("base"), F.explode("runs").alias("run"))
        .select("doc_id", "text_hash", (F.col("base") + F.col("run.first")).alias("start"), "run.n")
    )
    marks = parse.where("same").select("doc_id", "text_hash", "start", "n").unionByName(spread)
    marks = marks.groupBy("doc_id", "text_hash").agg(F.collect_list(F.shiftleft("start", MARK_BITS).bitwiseOR(F.col("n").cast("long"))).alias("marks"))
    return _with(texts, marks, "left").select("doc_id", "body", "marks").mapInArrow(
        _remover(length, with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def _with(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join per-text rows to their texts; NULL ids match each other."""
    marks = marks.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    same = texts.doc_id.eqNullSafe(marks.of_id) & (texts.text_hash == marks.of_hash)
    return texts.join(marks, same, how).drop("of_id", "of_hash")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What removing every 200-byte repeat leaves of each document."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"), with_text=False).drop("kept")
