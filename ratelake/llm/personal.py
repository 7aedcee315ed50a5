"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A linear-chain conditional random
field adds what they miss, such as phone numbers without a country code. It
labels chunks of text between white space by their shape (letters and digits
reduced to a and 9) and that of their neighbours. It is trained on
the small labelled table below and decoded by the Viterbi algorithm, many runs of
chunks at once.

Only chunks with a digit or an @ can be labelled. Text between them separates
runs that do not influence each other, so most of a text needs no decoding.

Spans are in code points, their end exclusive. Spans of the patterns always stay;
an added span never overlaps one, and keeps the number rules of its kind: parts of an IP
address up to 255, card numbers with 14 to 19 digits and a right check digit, phone
numbers with 7 to 15 digits.

Odd rows: NULL counts as empty, and empty texts have no spans. Repeated rows
each get a row. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Made-up sentences for training. [kind text] marks personal data.
LABELLED = """
Write to [email ann.lee@example.org] before Friday.
My address is [email j_smith99@mail.example.com], thanks.
Mail [email info@shop.example] or [email help-desk@shop.example.net].
Contact:[email first.last@uni.example.edu];
Follow @example on the usual sites.
Ask @ann_lee or @bob2 about it.
The server at [ip 192.0.2.17] is down.
Connect to [ip 198.51.100.4] and then [ip 203.0.113.250].
Logins from [ip 10.0.0.1], [ip 10.0.0.23] and others.
Host ([ip 172.16.254.1]) replied.
Version 2.0.1 replaces 1.9 from last year.
Install release 10.4.2 first.
Card [card 4111111111111111] was charged.
Pay with [card 5500 0000 0000 0004] today.
Her card [card 3400-0000-0000-009] expired.
Number [card 4012888888881881], valid until 09/27.
Use [card 6011 1111 1111 1117].
Call [phone +1 (212) 555-0147] now.
Ring [phone +44 20 7946 0018] or [phone +49 30 901820].
Phone: [phone (415) 555-0132], ask for Ann.
Reach me at [phone 415-555-0199] after six.
Fax [phone 1-800-555-0100].
Dial [phone 212.555.0123] please.
Tel [phone 030 90 18 20 55] in Berlin.
In 1999 there were 27 members, in 2004 only 12.
It costs 1,250.00 or 99 a month.
On 2021-03-04 at 10:30 we met.
See pages 12-15 and 110.
The score was 3-2 after 90 minutes.
Order 48213 has 3 items.
Room 204, floor 2, building 7.
About 3.14 times 2.5 is 7.85.
Between 1914 - 1918 and 1939 - 1945.
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
key AKIA4EXAMPLE7Q2 and hash 5d41402abc4b2a76b9719d911017c592
The id a1b2c3d4 appears 2 times.
1 2 3 4 5 6 7 8 9 10
Population 1 250 000 in 2010.
Lines 10, 20, 30 and 40.
Licensed under version 2.0 or 3.
"""

CHUNK = re.compile(r"\S+")
SIGN = re.compile(r"[0-9@]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")


def luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, looked up from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 14 <= m.end() - m.start():
                digits = [int(c) for c in m[0] if c not in " -"]
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.findall(m[0])) <= 15]
    return sorted(found)


def shape(chunk: str) -> str:
    """Letters become one a, digits 9 each up to five, then 9 and how many about."""
    core = re.sub(r"[^\W\d_]+", "a", chunk.strip(".,;:!?\"'"))
    return re.sub(r"[0-9]{6,}", lambda m: f"9<{min(len(m[0]) // 3, 8)}>", core)[:40]


@lru_cache(maxsize=100_000)
def features(chunk: str) -> tuple[str, ...]:
    own = shape(chunk)
    digits = sum(c.isdigit() for c in chunk)
    return (
        own,
        "kind " + re.sub(r"9+", "9", re.sub(r"9<\d>", "9", own)),
        f"digits {min(digits, 20) if digits < 4 else 4 + digits // 2}",
        f"dots {min(chunk.strip('.,').count('.'), 4)}" if digits else "no digit",
        f"mail {bool(re.search(r'[\w]@[\w-]+[.][\w]', chunk))}" if "@" in chunk else "no at",
        f"ends {chunk[0] if chunk[0] in '+(' else ''}{'-' in chunk}",
    )


class Tagger:
    """A linear-chain conditional random field; label 0 is other text."""

    def __init__(self, labelled: str = LABELLED, steps: int = 300, decay: float = 0.02):
        runs = [run for line in labelled.strip().splitlines() for run in _labelled_runs(line)]
        names = sorted({f for chunks, _ in runs for c in self._rows(chunks) for f in c})
        self.index = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(KINDS) + 1))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
        self._train(runs, steps, decay)

    @staticmethod
    def _rows(chunks: list[str]) -> list[tuple[str, ...]]:
        around = ["", *chunks, ""]
        return [
            (*features(c), *(f"before {f}" for f in (features(a)[1:3] if a else ("none",))), *(f"after {f}" for f in (features(b)[1:3] if b else ("none",))))
            for a, c, b in zip(around, chunks, around[2:])
        ]

    def _scores(self, runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded scores of each run's chunks, their features, and which chunks exist."""
        size = max(map(len, runs))
        width = max(len(r) for run in runs[:1] for r in self._rows(run)) + 4
        at = np.full((len(runs), size, width), len(self.index))
        real = np.zeros((len(runs), size), bool)
        for i, run in enumerate(runs):
            for j, row in enumerate(self._rows(run)):
                ids = [self.index[f] for f in row if f in self.index]
                at[i, j, : len(ids)] = ids
            real[i, : len(run)] = True
        return self.weights[at].sum(axis=2), at, real

    def _train(self, runs: list[tuple[list[str], list[int]]], steps: int, decay: float) -> None:
        """Gradient steps of equal sign-free size per weight (Adagrad) on the likelihood."""
        labels = len(self.moves)
        _, at, real = self._scores([chunks for chunks, _ in runs])
        truth = np.zeros((*real.shape, labels))
        for i, (_, tags) in enumerate(runs):
            truth[i, np.arange(len(tags)), tags] = 1
        pairs = np.einsum("ntk,ntl->kl", truth[:, :-1], truth[:, 1:])
        seen_w, seen_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(steps):
            scores = self.weights[at].sum(axis=2)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, scores.shape[1]):
                step = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1)
                forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            single = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
            both = forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
            wrong = np.zeros_like(self.weights)
            np.add.at(wrong, at, np.broadcast_to((truth - single)[:, :, None, :], (*at.shape, labels)))
            wrong -= decay * self.weights
            wrong[-1] = 0
            moves = pairs - (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1)) - decay * self.moves
            seen_w += wrong**2
            seen_m += moves**2
            self.weights += 0.5 * wrong / np.sqrt(seen_w)
            self.moves += 0.5 * moves / np.sqrt(seen_m)

    def tag(self, runs: list[list[str]]) -> list[list[int]]:
        """The most likely labels of each run, by Viterbi over runs of like length."""
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        found: list[list[int]] = [[] for _ in runs]
        while order:
            some = [order.pop()]
            while order and (len(some) + 1) * len(runs[some[0]]) <= 20_000 and 2 * len(runs[order[-1]]) >= len(runs[some[0]]):
                some.append(order.pop())
            scores, _, real = self._scores([runs[i] for i in some])
            best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                back[:, t] = np.where(real[:, t, None], ways.argmax(axis=1), np.arange(len(self.moves)))
                best = np.where(real[:, t, None], ways.max(axis=1) + scores[:, t], best)
            path = np.zeros(real.shape, np.int8)
            path[:, -1] = best.argmax(axis=1)
            for t in range(scores.shape[1] - 1, 0, -1):
                path[:, t - 1] = np.take_along_axis(back[:, t], path[:, t, None].astype(np.int64), axis=1)[:, 0]
            for i, labels in zip(some, path.tolist(), strict=True):
                found[i] = labels[: len(runs[i])]
        return found


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring chunks with a digit or an @, as (start, end)."""
    run: list[tuple[int, int]] = []
    done = 0
    for m in SIGN.finditer(text):
        if m.start() < done:
            continue
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        chunk = CHUNK.match(text, start)
        if run and not text[run[-1][1] : start].isspace():
            yield run
            run = []
        run.append((start, chunk.end()))
        done = chunk.end()
    if run:
        yield run


def _labelled_runs(line: str) -> Iterator[tuple[list[str], list[int]]]:
    text, marks = "", []
    for part in re.split(r"(\[\w+ [^]]+\])", line):
        kind, _, inside = part.strip("[]").partition(" ")
        marked = part.startswith("[") and kind in KINDS
        if marked:
            marks.append((len(text), len(text) + len(inside), 1 + KINDS.index(kind)))
        text += inside if marked else part
    for run in _runs(text):
        yield [text[a:b] for a, b in run], [next((k for x, y, k in marks if a < y and x < b), 0) for a, b in run]


tagger = lru_cache(maxsize=1)(Tagger)


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """Without punctuation around it, but with an opening bracket or plus sign."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


def plausible(kind: int, text: str) -> bool:
    """Whether an added span keeps the number rules of its kind; phone numbers may lack the country code."""
    if kind == KINDS.index("email"):
        return "@" in text
    if kind == KINDS.index("ip"):
        return any(k == kind and b - a == len(text) for a, k, b in well_formed(text))
    digits = [int(d) for d in DIGITS.findall(text)]
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == KINDS.index("card") else 7 <= len(digits) <= 15


def all_spans(texts: list[str]) -> list[tuple[list, list]]:
    """Per text: the spans of the patterns, and all spans."""
    model = tagger()
    runs = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    labels = model.tag([[texts[i][a:b] for a, b in run] for i, run in runs])
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, run), tags in zip(runs, labels, strict=True):
        at = 0
        while at < len(run):
            end = at + 1
            # Numbers may take several chunks; addresses never do.
            while tags[at] > 2 and end < len(run) and tags[end] == tags[at] and sum(b - a for a, b in run[at : end + 1]) <= 19:
                end += 1
            if tags[at]:
                start, stop = _trimmed(texts[i], run[at][0], run[end - 1][1])
                if start < stop and plausible(tags[at] - 1, texts[i][start:stop]):
                    added[i].append((start, tags[at] - 1, stop))
            at = end
    out = []
    for text, more in zip(texts, added, strict=True):
        base = well_formed(text)
        ends, clear = 0, []
        taken = iter([*base, (len(text) + 1, 0, len(text) + 1)])
        near = next(taken)
        for span in more:
            while near[0] < span[2]:
                ends, near = max(ends, near[2]), next(taken)
            if span[0] >= ends:
                clear.append(span)
        out.append((base, sorted(base + clear)))
    return out


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the number of spans the patterns
    find of each kind, base_sha256 (of their list) and spans, the list of all as
    kind:start:end."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, (base, spans) in zip(batch.column(0).to_pylist(), all_spans([t or "" for t in batch.column(1).to_pylist()]), strict=True):
                counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    fields = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document."""
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
