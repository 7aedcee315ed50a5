"""Exact and near duplicates against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
import re

from xxhash import xxh64_intdigest

from ratelake.llm.components import connected_components
from ratelake.llm.exact import duplicate_groups, kept_rows
from ratelake.llm.simhash import near_groups, one_per_group

SCHEMA = "text string, doc_id long, bits long, root string"


def table(spark, rows):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(t, d, 7, "x") for d, t in rows], SCHEMA)


def simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "delta", "Énd", "zeta", "eta"]
    base = [rng.choice(words) + str(rng.randrange(99)) for _ in range(400)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(30)))) for i in range(60)]
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(400)] = "changed"
        rows.append((1000 - i, "\t".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n"), (7, rows[7][1]), (503, "one"), (504, "ONE")]
    prints = [simhash(t) for _, t in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[find(i)] = find(j)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        smallest[find(i)] = min(d, smallest.get(find(i), d))
    want = sorted((d, f"{prints[i]:016x}", smallest[find(i)]) for i, (d, _) in enumerate(rows))
    assert len(set(smallest.values())) < len({p for p in prints})
    docs = table(spark, rows)
    assert sorted(map(tuple, near_groups(docs).collect())) == want
    stay = one_per_group(docs)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == set(smallest.values())


def test_near_groups_of_odd_tables(spark):
    assert near_groups(table(spark, [])).count() == 0
    unnamed = table(spark, [(None, "a b c d"), (None, "x y z")])
    assert [r.component_id for r in near_groups(unnamed).collect()] == [None, None]
    assert one_per_group(unnamed).count() == 2


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(9, i) for i in range(200, 260)]
    edges = spark.createDataFrame(chain + hub + [(3, 3), (260, 9)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect() if r.node != r.root}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 9 for i in range(200, 261)}}


def test_exact_groups(spark):
    spaced = ["a b", "a  b", "a\t\x0bb", "a b", " a b", "a b ", "A b"]
    rows = [(10 + i, t) for i, t in enumerate(spaced)] + [(5, None), (4, ""), (3, " "), (12, spaced[2]), (None, "a b"), (None, "only")]
    rows += [(100 + i, "copied often") for i in range(50)]
    same = {}
    for d, t in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(d)
    want = []
    for text, ids in same.items():
        keep = min((d for d in ids if d is not None), default=None)
        want += [(d, keep, len(ids), d == keep, hashlib.sha256(text.encode()).hexdigest()) for d in ids]
    docs = table(spark, rows)
    for frequent in (2, 1000):
        assert sorted(map(tuple, duplicate_groups(docs, frequent=frequent).collect()), key=str) == sorted(want, key=str)
    kept = kept_rows(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(same)
    assert duplicate_groups(table(spark, [])).count() == 0


def test_exact_groups_run_no_python(spark):
    plan = duplicate_groups(table(spark, [(1, "a")]).where("doc_id > 0"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
