"""Benchmark questions in training texts, also with other names and numbers.

Questions are looked for in two forms. The verbatim form is the words in lower
case without punctuation; in scripts that put no spaces between words, each
character counts as a word. In the template form, numbers, units and names are
replaced by typed placeholders. Neighbouring numbers share one placeholder, and so do
neighbouring names: ``1,250`` can stand for ``900``, and ``Mary Ann`` for ``Alice``.

Windows of ``window`` words of each form are hashed and joined. Windows of one text
and one question that lie at the same distance belong to one passage. A passage
counts if it holds ``run`` words (twice as many characters) or the whole question; a
question shorter than ``window`` is one window of its own length. The slots of a
template passage must also be consistent: wherever the question repeats a name,
number or unit, the text repeats its own.

Before the join, a bit table of the questions' windows discards most windows of
texts where they are made. Its size is bounded, whatever the number of questions;
what it lets through by chance, the join drops.

Odd rows: NULL and empty texts contain nothing, and NULL questions and those without
a word are never found. A question of one or two words is found in every text that
has them in a row. Questions that repeat are each reported. Repeated rows with the
same id are reported once. Extra columns are ignored.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratelake.llm.store import settled

WINDOW = 8
RUN = 13
#: Words that a window must have besides placeholders.
PLAIN = 3
#: Size limit of the bit table: 2**27 bits are 16 MiB.
MOST_BITS = 1 << 27
#: White space and ASCII punctuation separate words.
APART = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
MARKS = re.compile(r"\W+")
#: So do other spaces and punctuation.
SIGNS = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u30fb\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
SPACELESS = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
DIGIT = re.compile(r"\d")
#: Words for units, one or many.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams pound pounds ounce ounces ton tons ml l litre litres"
    " liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years"
    " dollar dollars euro euros cent cents percent degree degrees".split()
)
#: Words that begin sentences and are no names.
OPENERS = frozenset(
    "a an and are as at be but by can did do does each every find for from had has have he her his how i if in is it its let no not of"
    " on one or our she so some suppose that the their then there these they this to two was we were what when where which while"
    " who why will with would you your".split()
)
REMEMBERED = 100_000


class Codes(dict):
    """Words met so far: a word in UTF-8 to its hash, whose two lowest bits tell the placeholder."""

    def __missing__(self, word: bytes) -> int:
        plain = MARKS.sub("", word.decode()) or word.decode()
        low = plain.casefold()
        if DIGIT.search(plain):
            kind = NUMBER
        elif low in UNITS:
            kind = UNIT
        elif plain[:1].isupper() and plain[1:].islower() and low not in OPENERS:
            kind = NAME
        else:
            kind = 0
        code = xxh64_intdigest(low) >> 3 << 2 | kind
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code
        return code


NUMBER, UNIT, NAME = 1, 2, 3
CODES = Codes()


def coded(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and their codes."""
    if not text.isascii():
        text = SPACELESS.sub(r" \g<0> ", SIGNS.sub(" ", text.decode(errors="replace"))).encode()
    words = text.translate(APART).split()
    return words, np.fromiter(map(CODES.__getitem__, words), np.int64, len(words)).view(np.uint64)


def rolled(codes: np.ndarray, window: int, seed: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of one code, of two, and so on up to ``window``."""
    hashes = np.full(len(codes), seed, np.uint64)
    for i in range(min(window, len(codes))):
        hashes = (hashes[: len(codes) - i] ^ codes[i:]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        yield hashes.view(np.int64)


def template_windows(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The place of each usable window of the template, its hash, which template
    words are placeholders, and where each begins in the text."""
    kinds = codes & np.uint64(3)
    again = np.zeros(len(codes), bool)
    again[1:] = (kinds[1:] == kinds[:-1]) & ((kinds[1:] == NUMBER) | (kinds[1:] == NAME))
    starts = np.flatnonzero(~again)
    kinds = kinds[starts]
    slots = kinds > 0
    if len(starts) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), slots, starts
    *_, hashes = rolled(np.where(slots, kinds, codes[starts]), window, 1)
    filled = np.concatenate([[0], np.cumsum(slots)])
    at = np.flatnonzero(window - (filled[window:] - filled[:-window]) >= min(PLAIN, window))
    return at, hashes[at], slots, starts


def run_length(words: list[bytes], run: int) -> int:
    """``run``, or twice that for questions mostly of single characters, as these say less than words."""
    return run * 2 if 2 * sum(SPACELESS.match(w.decode()) is not None for w in words) > len(words) else run


HIT_FIELDS = "id long, text_key long, place int, hash long, slots array<string>, size int, least int"


def _window_rows(rows: DataFrame, window: int, run: int, asked: tuple[bytes, set[int]] | None) -> DataFrame:
    """The windows of ``rows`` (id, text_key, text) with their number of words
    (``size``), the values in their slots (NULL for verbatim ones), and how many
    windows a passage of this form needs (``least``).

    Without ``asked`` these are the windows of questions; with the questions' bit
    table and verbatim sizes, those of texts that the table knows."""
    shared = rows.sparkSession.sparkContext.broadcast(asked)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sizes = shared.value or (None, None)
        known = None if bits is None else np.frombuffer(bits, np.uint8)

        def asked_for(found: np.ndarray) -> np.ndarray:
            if known is None:
                return np.arange(len(found))
            bit = found & (len(known) * 8 - 1)
            return np.flatnonzero(known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)

        for batch in batches:
            parts, values = [], []
            for i, text in enumerate(batch.column(2)):
                words, codes = coded(text.as_py() or b"")
                needed = run if known is not None else run_length(words, run)
                at, found, slots, starts = template_windows(codes, window)
                hit = asked_for(found)
                ends = np.append(starts[1:], len(words))
                for place in at[hit].tolist():
                    filled = np.flatnonzero(slots[place : place + window]) + place
                    values.append([b" ".join(words[starts[k] : ends[k]]).decode().lower() for k in filled])
                if len(hit):
                    parts.append((i, at[hit], found[hit], window, min(needed - window + 1, len(at))))
                for size, found in enumerate(rolled(codes & ~np.uint64(3), window, 2), 1):
                    if size in (sizes or {min(window, len(words))}):
                        hit = asked_for(found)
                        if size < window:  # Each is a whole question, so one of a kind is enough.
                            hit = hit[np.unique(found[hit], return_index=True)[1]]
                        if len(hit):
                            parts.append((i, hit, found[hit], size, min(needed - window + 1, len(found))))
                            values += [None] * len(hit)
            if parts:
                row, places, hashes, size, least = zip(*parts, strict=True)
                counts = [len(p) for p in places]
                taken = pa.array(np.repeat(row, counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(np.concatenate(places), pa.int32())]
                    + [pa.array(np.concatenate(hashes), pa.int64()), pa.array(values, pa.list_(pa.string()))]
                    + [pa.array(np.repeat(c, counts), pa.int32()) for c in (size, least)],
                    names=["id", "text_key", "place", "hash", "slots", "size", "least"],
                )

    return rows.mapInArrow(made, HIT_FIELDS)


def _bit_table(hashes: DataFrame) -> bytes:
    """A table with the bit of each hash set, about a thousand bits a hash within
    the size limit. Spark combines the bits; the table's bytes are all that is collected."""
    size = 1 << 16
    while size < min(MOST_BITS, 1024 * hashes.count()):
        size *= 2
    bit = F.col("hash").bitwiseAND(F.lit(size - 1))
    octets = hashes.groupBy(F.shiftright(bit, 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(hash & 7 as int))")).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for part in octets.toLocalIterator():
        table[part["at"]] = part["bits"]
    return table.tobytes()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Pairs of a text of ``docs`` (doc_id, text) and a question of ``benchmark``
    (item_id, text) in it: doc_id, text_key (xxhash64 of the text), item_id,
    n_words (words of the longest common passage) and exact (whether names
    and numbers are the question's own)."""
    asked = benchmark.select(F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    asked = settled(_window_rows(asked.distinct(), window, run, None), "questions")
    sizes = {r["size"] for r in asked.where("slots is null").select("size").distinct().collect()}
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    found = _window_rows(texts, window, run, (_bit_table(asked.select("hash")), sizes)).drop("size", "least")
    # Stored, as lengths and slots below both start from them: texts are read once.
    hits = settled(found.distinct(), "shared-windows")

    questions = asked.select(
        "hash", "size", "least", F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    met = hits.join(questions, "hash").withColumns({"shift": F.col("place") - F.col("item_place"), "verbatim": F.col("item_slots").isNull()})
    passage = ["id", "text_key", "item_id", "item_key", "verbatim", "shift"]
    filled = met.where("not verbatim").select(*passage, F.explode_outer(F.arrays_zip("item_slots", "slots")).alias("slot"))
    # Per passage and value of the question, the text must have one value.
    values = filled.groupBy(*passage, "slot.item_slots").agg(F.min("slot.slots").alias("low"), F.max("slot.slots").alias("high"))
    sound = values.groupBy(*passage).agg(
        F.min(F.col("low").eqNullSafe(F.col("high"))).alias("consistent"), F.min(F.col("low").eqNullSafe(F.col("item_slots"))).alias("exact")
    )
    lengths = met.groupBy(*passage).agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max("least").alias("least")).where("n >= least")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in passage]
    enough = lengths.alias("a").join(sound.alias("b"), same, "left").where("a.verbatim or consistent").select("a.*", F.expr("a.verbatim or exact").alias("exact"))
    return enough.groupBy(F.col("id").alias("doc_id"), "text_key", "item_id").agg(
        F.max(F.col("n") + F.col("size") - 1).alias("n_words"), F.max("exact").alias("exact")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark question, with all their columns."""
    leaks = find_leaks(docs, benchmark, window, run).select(F.col("doc_id").alias("leak_id"), "text_key").distinct()
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks.leak_id) & (F.xxhash64(docs.text) == leaks.text_key), "left_anti")


def leaked_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark questions, with the questions."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")).drop("text_key")
