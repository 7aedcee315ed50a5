"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

A vocabulary of ranked byte strings is compiled into the merge that makes each token.
A word then runs through a transducer byte by byte. What a state must remember are
the positions from which a token may still go on, each with the token that ends
there and the tokens since the last output. The state set is never built as a whole: a
transition is worked out when a text first takes it, and kept. Tokens that all
positions of a state agree on are emitted at once, at most the length of the longest
token behind the input, so memory stays constant however long a word is.

Decoding turns ids into bytes and bytes into text with a state machine for UTF-8, so
a character split over tokens or over steps comes out whole. Bytes that are no
UTF-8 become U+FFFD.

The ids are those of the tiktoken library for the same ranks and split pattern, without
special tokens.

Odd rows: NULL counts as empty, and empty texts have no tokens. Repeated rows each get a
row. Texts of any length are encoded whole. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import marshal
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split into words, each encoded on its own.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space in a row, but for the last character before a word.
GAPS = regex.compile(r"(\s+(?=\s\S)|\s{2,}\Z)")
DOUBLE = regex.compile(r"\s\s")
#: Transitions and words that a Python worker keeps; beyond that it starts anew.
TRANSITIONS = 400_000
WORDS = 200_000
SHORT = 48
#: Words encoded or ids decoded at a time.
STEP = 1 << 16
NEVER = 1 << 62


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Byte-pair encoding by its definition: merge the lowest rank, leftmost first."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def compiled(ranks: dict[bytes, int]) -> dict[bytes, tuple[int, int]]:
    """The two tokens that each longer token is merged from. Tokens that merging
    never reaches are left out."""
    made = {}
    for token, rank in ranks.items():
        if len(token) > 1:
            parts = merged(token, {t: r for i in range(len(token)) for j in range(i + 2, len(token) + 1) if (r := ranks.get(t := token[i:j], rank)) < rank})
            if len(parts) == 2:
                made[token] = (ranks[parts[0]], ranks[parts[1]])
    return made


class Transducer:
    """Encoder and decoder of one vocabulary; transitions are added as texts need them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        made = compiled(ranks)
        texts = {i: t for t, i in ranks.items()}
        self.ids = {t: i for t, i in ranks.items() if len(t) == 1 or t in made}
        self.beginnings = {t[:n] for t in self.ids for n in range(1, len(t))}
        self.pairs = {left << 32 | right: ranks[token] for token, (left, right) in made.items()}
        # What stands at a token's edges while it is merged, each part with the rank that ends it.
        self.right_edge = {i: [(i, NEVER)] for i in self.ids.values()}
        self.left_edge = dict(self.right_edge)
        for token in sorted(made, key=len):
            rank, (left, right) = ranks[token], made[token]
            self.left_edge[rank] = [*self.left_edge[left][:-1], (left, rank), (rank, NEVER)]
            self.right_edge[rank] = [*self.right_edge[right][:-1], (right, rank), (rank, NEVER)]
        # The best rank at which a token merges with one that begins with a given byte.
        self.merges_with: dict[int, int] = {}
        for token, (left, right) in made.items():
            key = left << 8 | token[len(token) - len(texts[right])]
            self.merges_with[key] = min(ranks[token], self.merges_with.get(key, NEVER))
        listed = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.letters = np.frombuffer(b"".join(listed), np.uint8)
        self.sizes = np.array([len(t) for t in listed])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.words: dict[str, bytes] = {}
        self.next: dict[int, tuple[int, bytes]] = {}
        self._restart()

    def _restart(self) -> None:
        # A state is a list of ways, kept as bytes. A way: the bytes since a position, the
        # token that ends there, the tokens not yet emitted.
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []
        self._number([(b"", -1, ())])
        self.next.clear()

    def _number(self, ways: list) -> int:
        """A state's place in ``states``, shifted to leave room for a byte."""
        state = marshal.dumps(ways, 2)
        number = self.numbers.setdefault(state, len(self.states) << 8)
        if number >> 8 == len(self.states):
            self.states.append(state)
        return number

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border
        ever comes before the merges on either side of it."""
        ends, starts = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = ends[i], starts[j]
            rank = self.pairs.get(x << 32 | y, NEVER)
            if rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def settled(self, token: int, byte: int) -> bool:
        """Whether nothing that begins with ``byte`` can change a token before it."""
        for part, until in self.right_edge[token]:
            if self.merges_with.get(part << 8 | byte, NEVER) < until:
                return False
        return True

    def _transition(self, state: int, byte: int) -> tuple[int, bytes]:
        letter, ways, here = bytes([byte]), [], None
        for tail, last, waiting in marshal.loads(self.states[state >> 8]):
            if not tail and last >= 0 and self.settled(last, byte):
                last = -1
            tail += letter
            if here is None and (token := self.ids.get(tail)) is not None and (last < 0 or self.apart(last, token)):
                here = (b"", token, (*waiting, token))
            if tail in self.beginnings:
                ways.append((tail, last, waiting))
        ways.append(here)
        shared = os.path.commonprefix([w[2] for w in ways]) if ways[0][2] else ()
        if len(self.next) >= TRANSITIONS:
            self._restart()
            state = None
        number = self._number([(tail, last, waiting[len(shared) :]) for tail, last, waiting in ways])
        found = number, array("I", shared).tobytes()
        if state is not None:
            self.next[state + byte] = found
        return found

    def feed(self, state: int, data: bytes) -> tuple[int, bytes]:
        """Take some bytes of a word: the state after them, and the packed ids that no
        continuation can change any more. A word begins in state 0."""
        known, packed = self.next, []
        for byte in data:
            try:
                state, out = known[state + byte]
            except KeyError:
                state, out = self._transition(state, byte)
            if out:
                packed.append(out)
        return state, b"".join(packed)

    def rest(self, state: int) -> bytes:
        """Packed ids still to come when a word ends in a state."""
        return array("I", marshal.loads(self.states[state >> 8])[-1][2]).tobytes()

    def stretch(self, text: str) -> bytes:
        """Packed ids of a stretch of text without inner single spaces."""
        words = PATTERN.findall(text)
        found = b"".join([self.words.get(w) or self.word(w) for w in words]) if len(words) > 1 else self.word(text)
        self._keep(text, found)
        return found

    def word(self, word: str) -> bytes:
        """Packed ids of one word, which is a token itself or goes through the transducer."""
        data = word.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            found = array("I", (whole,)).tobytes()
        else:
            state, packed = 0, []
            for i in range(0, len(data), STEP):
                state, out = self.feed(state, data[i : i + STEP])
                packed.append(out)
            found = b"".join([*packed, self.rest(state)])
        self._keep(word, found)
        return found

    def _keep(self, text: str, found: bytes) -> None:
        if len(text) <= SHORT:
            if len(self.words) >= WORDS:
                self.words.clear()
            self.words[text] = found

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids as unsigned 32-bit integers, some at a time."""
        known = self.words.get
        for part in GAPS.split(text) if DOUBLE.search(text) else [text]:
            # A single space always begins a word.
            first, *more = part.split(" ")
            if first:
                yield known(first) or self.stretch(first)
            for i in range(0, len(more), STEP):
                yield b"".join([known(w) or self.stretch(w) for w in map(" ".__add__, more[i : i + STEP])])

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed ids, some tokens at a time."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(packed, np.uint32)
        for i in range(0, len(ids), STEP):
            some = ids[i : i + STEP]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            place = np.repeat(self.places[some] - ends + sizes, sizes) + np.arange(ends[-1])
            yield machine.decode(self.letters[place].tobytes())
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def transducer(content: bytes) -> Transducer:
    """The transducer of a rank file's content, kept by each Python worker."""
    return Transducer(read_ranks(content))


def encode_texts(docs: DataFrame, ranks: str, with_ids: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids_sha256 (of the packed
    ids), decoded_sha256 (of the text they decode to) and the ids themselves.

    ``ranks`` is the path of a rank file that the session's machine can read."""
    with open(ranks, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(content.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                packed = b"".join(machine.encode(text.as_py() or ""))
                decoded = hashlib.sha256()
                for part in machine.decode(packed):
                    decoded.update(part.encode())
                ids = np.frombuffer(packed, np.uint32).astype(np.int64) if with_ids else None
                digest = hashlib.sha256(np.frombuffer(packed, np.uint32).astype("<u4")).hexdigest()
                rows.append((doc_id.as_py(), len(packed) // 4, digest, decoded.hexdigest(), ids))
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=fields)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<long>")


def default_ranks() -> str:
    """byte_bpe_multi_50k.tiktoken in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's tokens in the vocabulary for many languages."""
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), default_ranks(), with_ids=False).drop("ids")
