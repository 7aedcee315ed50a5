"""Byte-pair encoding of whole texts, and decoding back.

Texts are split into words, and each word goes through a streaming transducer.
For each position it keeps the last
token of the text up to there: the one token that ends there and stands next
to the last token of what precedes it without the two being merged otherwise.
However the text goes on, its tokens pass through one of the last ``lookahead``
positions, the length of the merge list's longest token. As soon as the tokens
that lead to all of these positions share a beginning, that beginning is stable
and is emitted. Memory stays constant however long a word is.

Decoding maps ids to bytes and bytes to text with an incremental UTF-8 state
machine, so a character split over two tokens, or over two steps, is whole again.
Bytes that are no UTF-8 become U+FFFD.

Works with byte-level merge lists in the tokenizers library's JSON format and
gives the same ids. Strings of added tokens in a text become these tokens.

Odd rows: NULL counts as empty, and empty texts have no tokens. Repeated rows
each get a row. Extra columns are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
DOUBLE_SPACE = regex.compile(r"\s\s")
#: Several white space characters: all but the last form a word, at a text's end all.
SPACES = regex.compile(r"(\s+(?=\s\S)|\s{2,}\Z)")
#: Words remembered with their ids by each Python worker, and the longest of them.
REMEMBERED = 600_000
SHORT = 64
#: Words or tokens handled per step.
STEP = 1 << 16
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """One merge list. As a dict: the packed ids of short stretches met so far.

    Every merge must make a token of its own, as trained merge lists do."""

    def __init__(self, definition: bytes):
        super().__init__()
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        # All tokens' bytes in a row, and the size and place of each.
        listed = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.letters = np.frombuffer(b"".join(listed), np.uint8)
        self.sizes = np.array([len(t) for t in listed])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.lookahead = max(map(len, self.ids))
        self.ranks: dict[int, int] = {}
        # The part at a token's left and right edge while it is being merged, with
        # the rank of the merge that ends that part.
        self.left_edge = {i: [(i, NEVER)] for i in texts}
        self.right_edge = dict(self.left_edge)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = map(as_bytes, merge if isinstance(merge, list) else merge.split(" "))
            left, right, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks[left << 32 | right] = rank
            self.left_edge[made] = [*self.left_edge[left][:-1], (left, rank), (made, NEVER)]
            self.right_edge[made] = [*self.right_edge[right][:-1], (right, rank), (made, NEVER)]
        self.side_by_side: dict[int, bool] = {}
        self.beginnings = {b[:n] for b in self.ids for n in range(len(b) + 1)}
        self.states, self.endings = [b""], [[]]
        self.numbers: dict[bytes, int] = {b"": 0}
        self.steps: dict[int, int] = {}
        added = "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))
        self.split = regex.compile(f"({added})").split if added else lambda text: [text]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when side by side: at no time are the
        parts at their common edge the next to be merged."""
        ends, starts = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = ends[i], starts[j]
            rank = self.ranks.get(x << 32 | y, NEVER)
            if rank < x_ends and rank <= y_ends and rank != NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> int:
        """From the longest token beginning that ends at one position to that of the
        next; ``endings`` has the tokens that end there, the longest first."""
        seen = self.states[state] + bytes([byte])
        while seen not in self.beginnings:
            seen = seen[1:]
        if seen not in self.numbers:
            self.numbers[seen] = len(self.states)
            self.states.append(seen)
            found = ((self.ids.get(seen[i:]), len(seen) - i) for i in range(len(seen)))
            self.endings.append([f for f in found if f[0] is not None])
        self.steps[state << 8 | byte] = self.numbers[seen]
        return self.numbers[seen]

    def stream(self, word: bytes) -> Iterator[list[int]]:
        """Tokens of a word of any length, as soon as they are stable."""
        steps, endings, known = self.steps, self.endings, self.side_by_side
        last, begins, base = [-1], [0], 0  # last token up to each position from ``base`` on, and where it begins
        state = 0
        for end, byte in enumerate(word, 1):
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            for token, length in endings[state]:
                start = end - length
                before = last[start - base] if start >= base else None
                if before is None:
                    continue
                if before < 0:
                    break
                fits = known.get(before << 32 | token)
                if fits is None:
                    fits = known[before << 32 | token] = self.fits(before, token)
                if fits:
                    break
            last.append(token)
            begins.append(start)
            if end - base > 8 * self.lookahead:
                stable = self._meeting(begins, end, base)
                if stable > base:
                    yield self._back(last, begins, stable, base)
                    last, begins, base = last[stable - base :], begins[stable - base :], stable
        yield self._back(last, begins, len(word), base)
        if len(known) > REMEMBERED:
            known.clear()

    def _meeting(self, begins: list[int], end: int, base: int) -> int:
        """The last position that the tokens of every continuation pass through."""
        ways = set(range(end - self.lookahead + 1, end + 1))
        while len(ways) > 1:
            far = max(ways)
            ways.remove(far)
            ways.add(max(begins[far - base], base))
        return ways.pop()

    @staticmethod
    def _back(last: list[int], begins: list[int], at: int, base: int) -> list[int]:
        tokens = []
        while at > base:
            tokens.append(last[at - base])
            at = begins[at - base]
        return tokens[::-1]

    def __missing__(self, stretch: str) -> bytes:
        words = PATTERN.findall(stretch)
        if len(words) > 1:
            packed = b"".join(map(self.__getitem__, words))
        else:
            packed = b"".join([pack(f"<{len(t)}I", *t) for w in words for t in self.stream(w.encode())])
        if len(stretch) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, some at a time."""
        for part in self.split(text):
            if part in self.added:
                yield np.array([self.added[part]], "<u4").tobytes()
                continue
            for stretch in SPACES.split(part) if DOUBLE_SPACE.search(part) else [part]:
                # A single space always begins a word.
                first, *more = stretch.split(" ")
                if first:
                    yield self[first]
                for i in range(0, len(more), STEP):
                    yield b"".join([self[" " + w] for w in more[i : i + STEP]])

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed ids, some tokens at a time."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(packed, "<u4")
        for i in range(0, len(ids), STEP):
            sizes = self.sizes[ids[i : i + STEP]]
            ends = np.cumsum(sizes)
            place = np.repeat(self.places[ids[i : i + STEP]] - ends + sizes, sizes) + np.arange(ends[-1])
            yield machine.decode(self.letters[place].tobytes())
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(definition: bytes) -> Codec:
    """The codec of a tokenizer file's content, kept by each Python worker."""
    return Codec(definition)


def encode_texts(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids_sha256 (of the
    packed ids), decoded_sha256 (of the decoded text) and the ids themselves.

    ``tokenizer`` is the path of a JSON file that the session's machine can read."""
    with open(tokenizer, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                packed = b"".join(bpe.encode(text.as_py() or ""))
                decoded = hashlib.sha256()
                for part in bpe.decode(packed):
                    decoded.update(part.encode())
                ids = np.frombuffer(packed, "<i4") if with_ids else None
                rows.append((doc_id.as_py(), len(packed) // 4, hashlib.sha256(packed).hexdigest(), decoded.hexdigest(), ids))
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=fields)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's tokens, and of the text they decode to."""
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer(), with_ids=False).drop("ids")
