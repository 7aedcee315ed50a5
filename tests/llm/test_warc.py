"""Archives: round trip, revisits, repeatable files."""

from __future__ import annotations

import gzip
import hashlib
import os

from ratelake.llm.warc import read_archive, write_archive

SCHEMA = "html string, page_id long, url string, size int, digest string"


def pages(spark, rows, parts=3):
    return spark.createDataFrame([(h, p, u, 1, "x") for p, u, h in rows], SCHEMA).repartition(parts)


def files(folder):
    return {n: open(f"{folder}/{n}", "rb").read() for n in sorted(os.listdir(folder)) if n.startswith("pages-")}


def test_round_trip(spark, scratch):
    long, other = "<p>é</p>" * 200, "x" * 1000
    rows = [(i, f"http://a.example/{i}", f"<p>{i}</p>" * (i % 90)) for i in range(0, 600, 3)]
    rows += [(1, "u", long), (4, "u\r\nX: y", long), (7, "u", long), (7, "u", long), (10, None, other), (2, "u", "short"), (5, "u", "short")]
    rows += [(8, "u", None), (11, "u", ""), (None, "u", other), (None, "v", "lone")]
    for name, parts in (("a", 2), ("b", 7)):
        write_archive(pages(spark, rows, parts), f"{scratch}/{name}", shard_bytes=20_000, file_bytes=4_000)
    assert files(f"{scratch}/a") == files(f"{scratch}/b")
    assert len(files(f"{scratch}/a")) > 4
    got = read_archive(spark, f"{scratch}/a").collect()
    keeper = {long: 7, other: 10}
    by_text = {}
    for p, _, h in rows:
        by_text.setdefault(h or "", []).append(p)
    want, held = [], set()
    for p, _, h in rows:
        body = (h or "").encode()
        shared = len(body) >= 1000 and len(by_text[h]) > 1
        first = shared and p == max(x for x in by_text[h] if x is not None) and h not in held
        held |= {h} if first else set()
        kind = ("revisit", max(x for x in by_text[h] if x is not None)) if shared and not first else ("response", None)
        want.append((p, len(body), hashlib.sha1(body).hexdigest(), *kind))
    assert keeper.keys() <= held
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    payloads = {(r.page_id, r.payload_digest): r.payload for r in got if r.record_type == "response"}
    assert payloads[7, hashlib.sha1(long.encode()).hexdigest()].decode() == long
    first = gzip.decompress(next(iter(files(f"{scratch}/a").values())))
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_table(spark, scratch):
    write_archive(pages(spark, []), f"{scratch}/empty")
    assert read_archive(spark, f"{scratch}/empty").count() == 0
