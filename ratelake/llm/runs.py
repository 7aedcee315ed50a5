"""Periodic runs of words in texts, and texts without them.

A run is a stretch of words that repeats with some smallest period and can't be
extended. Generated pages, stuck crawlers and model outputs are full of them.

1. A word of a run with at least ``exponent`` periods occurs that often. Texts are cut
   where words are rarer, which leaves nothing of most texts.
2. The first phase of Baier's suffix sorter groups the suffixes of each stretch by the
   longest Lyndon word they begin with, from the highest group down. That gives the
   Lyndon array at once, for the order of words and for its reverse.
3. Every run holds a Lyndon root that is the longest Lyndon word at its place in one of the
   two orders. Each such word is extended to both sides by longest common extensions, and
   what reaches the size asked for is a run.

Extensions are found by hashes of prefixes. Each run is then compared word by word; if
hashes ever misled, others are taken.

Odd rows: NULL and empty texts have no words and no runs, and collapse to an empty text.
Repeated rows each get a row. Texts of any length are read whole. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least periods and least words of a run.
EXPONENT = 4
LENGTH = 6
#: How often stretches are cut at rare words before they are searched.
CUTS = 4


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by the longest known Lyndon word they begin with. Groups are taken
    from the highest down. Each member of a group prolongs the word of the nearest place
    before it that lies in a lower group; places prolonged alike form a new group just above
    their old one."""
    n = len(codes)
    length, group = [1] * n, [0] * n
    by_code: dict[int, list[int]] = {}
    for i, code in enumerate(codes):
        by_code.setdefault(code, []).append(i)
    members = [by_code[code] for code in sorted(by_code)]
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    # Groups are linked by height, and the places in groups still to be taken in text order.
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, n)), list(range(1, n + 2))
    current = len(members) - 1
    while current >= 0:
        prolonged: list[list[int]] = []  # copies, place
        size = 0
        for i in members[current]:
            if group[i] != current:
                continue  # moved to a higher group
            size = length[i]
            left, right = before[i], after[i]
            before[right] = left
            if left >= 0:
                after[left] = right
                if prolonged and prolonged[-1][1] == left:
                    prolonged[-1][0] += 1
                else:
                    prolonged.append([1, left])
        members[current] = []
        # More copies make a higher suffix; what is put just above the old group first ends up highest.
        prolonged.sort(key=lambda p: -p[0])
        made: dict[tuple[int, int], int] = {}
        for copies, place in prolonged:
            old = group[place]
            new = made.get((old, copies))
            if new is None:
                new = made[old, copies] = len(members)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            members[new].append(place)
            group[place] = new
            length[place] += copies * size
        current = below[current]
    return length


def stretches(codes: np.ndarray, times: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches in which words occur ``times`` times, by start and word numbers. No run
    with that many periods reaches beyond one."""
    waiting = [(0, codes, 0)]
    while waiting:
        begin, some, cuts = waiting.pop()
        _, numbers, counts = np.unique(some, return_inverse=True, return_counts=True)
        often = counts[numbers] >= times
        if cuts == CUTS or often.all():
            yield begin, numbers
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= least
        waiting += [(begin + a, some[a:b], cuts + 1) for a, b in zip(starts[long].tolist(), ends[long].tolist())]


def common(hashes: np.ndarray, powers: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words agree from a on and from b on (a < b), at most ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        half = (low + high + 1) >> 1
        same = (hashes[a + half] - hashes[a]) * powers[b - a] == hashes[b + half] - hashes[b]
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def find_runs(codes: np.ndarray, exponent: int = EXPONENT, least: int = LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run with at least ``exponent`` periods
    and ``least`` words, by start, then period."""
    found: set[tuple[int, int, int]] = set()
    for begin, some in stretches(codes, exponent, least):
        n = len(some)
        places, roots = [], []
        for order in (some, some.max(initial=0) - some):
            root = np.array(lyndon_lengths(order.tolist()), np.int64)
            at = np.flatnonzero(np.arange(n) + root < n)
            at = at[some[at] == some[at + root[at]]]
            places.append(at)
            roots.append(root[at])
        at, root = np.concatenate(places), np.concatenate(roots)
        seed = 0
        while len(at):
            seed += 1
            rng = np.random.default_rng(seed)
            values = rng.integers(1 << 63, size=n, dtype=np.uint64)[some]
            powers = np.full(n + 1, rng.integers(1 << 62, dtype=np.uint64) * np.uint64(2) + np.uint64(1), np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            forth = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:n])])
            back = np.concatenate([[np.uint64(0)], np.cumsum(values[::-1] * powers[:n])])
            right = common(forth, powers, at, at + root, n - at - root)
            left = common(back, powers, n - at - root, n - at, at)
            start, length = at - left, left + root + right
            enough = length >= np.maximum(least, exponent * root)
            here = set(zip(start[enough].tolist(), length[enough].tolist(), root[enough].tolist()))
            if all(np.array_equal(some[s : s + m - q], some[s + q : s + m]) for s, m, q in here):
                found |= {(begin + s, m, q) for s, m, q in here}
                break
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, exponent: int = EXPONENT, least: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``runs`` (start, length and period in
    words, by start, then period), and ``collapsed``: the words left when of each run only
    its first period stays, joined by spaces."""
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, left = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                numbers = dict(zip(dict.fromkeys(words), range(len(words))))
                found = []
                if len(words) >= least:
                    found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), exponent, least)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = compress(words, kept.tolist())
                runs.append([{"start": s, "length": m, "period": q} for s, m, q in found])
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kinds), pa.array(left, pa.string())], names=["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the longest run with its periods in
    thousandths, and digests of all runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
