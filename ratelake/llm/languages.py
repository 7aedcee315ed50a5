"""Language of texts by compression.

A text shrinks most when the compressor already knows its language. For each
language a Zstandard dictionary of raw sample text is kept; a text is
compressed with each, and the smallest output names the language. If the two
smallest outputs are nearly equal, the text is in none or in several of the
languages, and is rejected.

Texts are put in lower case and stripped of ASCII digits and punctuation first,
then compressed in blocks, since a long text would otherwise teach the
compressor its own language. Every block of the whole text counts. Equal
outputs, as very short texts give, go to the language with more different labelled texts.

Dictionaries are fitted on a bounded sample: per language at most ``SAMPLE`` different
texts, picked by a hash. Of longer texts the first ``SAMPLE_CHARS`` characters count.

Odd rows: texts that are NULL or have no letter get ``und`` and score 0, and are
rejected. Labels that are NULL teach nothing. Without any labelled text all
get ``und``. Repeated rows each get a row. Extra columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.store import settled

UNKNOWN = "und"
SAMPLE = 400
SAMPLE_CHARS = 8192
DICTIONARY_BYTES = 1 << 16
BLOCK = 4096
LEVEL = 6
#: Least share by which the best output must be smaller than the next.
MARGIN = 0.002
LETTER = regex.compile(r"\p{L}")
SIGNS = string.punctuation.encode() + string.digits.encode()


def plain_bytes(text: str) -> bytes:
    """What is compressed of a text: nothing if it has no letter."""
    return text.lower().encode().translate(None, SIGNS) if LETTER.search(text) else b""


def fit(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, bytes]:
    """Sample text per language from ``labelled`` (text, lang), the most frequent
    language first."""
    text = F.substring("text", 1, SAMPLE_CHARS)
    usable = labelled.where("lang is not null and text is not null").select("lang", text.alias("text"), F.xxhash64(text).alias("place"))
    # Copies are put together by their hashes first, so that they crowd out no other text.
    different = settled(usable.select("lang", "place").distinct(), "labelled-texts")
    counts = different.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return {}
    # The hash thins each language to a few times the sample before its texts are put in order.
    share = F.create_map(*(F.lit(x) for r in counts for x in (r.lang, min(1.0, 4 * sample / r["count"]))))
    thinned = different.where(F.pmod("place", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    picked = thinned.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("place"))).where(F.col("nth") <= sample)
    first = usable.join(F.broadcast(picked), ["lang", "place"]).select("lang", "nth", "text").distinct()
    texts: dict[str, list[bytes]] = {}
    for row in first.orderBy("lang", F.desc("nth"), "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(plain_bytes(row.text))
    return {r.lang: b" ".join(dict.fromkeys(texts[r.lang]))[-DICTIONARY_BYTES:] for r in counts if r.lang in texts}


class Classifier:
    """Compressors primed with one language each."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = [k for k, v in samples.items() if v]
        self.compressors = []
        for name in self.names:
            known = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share by which its output is the smallest."""
        plain = plain_bytes(text or "")
        if not plain or not self.names:
            return UNKNOWN, 0.0
        blocks = [plain[i : i + BLOCK] for i in range(0, len(plain), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), rank) for rank, c in enumerate(self.compressors))
        return self.names[sizes[0][1]], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def predict(docs: DataFrame, samples: dict[str, bytes], carry: list[str]) -> DataFrame:
    """lang_pred and score (0 to 1) of each row of ``docs``, and the columns
    ``carry`` as carried_0 and so on, so that no name clashes."""
    names = [f"carried_{i}" for i in range(len(carry))]
    # A text that is carried is sent once.
    place = carry.index("text") if "text" in carry else len(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in batches:
            found = [classifier.classify(t.as_py()) for t in batch.column(place)]
            languages, scores = zip(*found, strict=True) if found else ((), ())
            more = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], *more], names=[*names, "lang_pred", "score"])

    kept = docs.select(*(F.col(c).alias(n) for c, n in zip(carry, names, strict=True)), *(["text"] if place == len(carry) else []))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in kept.schema[: len(carry)]]
    return kept.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by checksum, that never teach."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, held_out, lang_pred, score.

    Learns from the labelled rows that are not held out."""
    samples = fit(docs.where(~held_out(F.col("doc_id"))))
    doc_id = F.col("carried_0")
    return predict(docs, samples, ["doc_id"]).select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all their columns."""
    samples = fit(docs.where(~held_out(F.col("doc_id"))))
    known = predict(docs, samples, docs.columns).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= margin))
    return known.select(*(F.col(f"carried_{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document."""
    return identify(spark.read.parquet(f"{tables}/documents.parquet"))
