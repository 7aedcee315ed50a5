"""Chats, licences and languages on small made-up tables."""

from __future__ import annotations

import random
import re
import textwrap

from ratelake.llm.chats import format_chats
from ratelake.llm.languages import document_languages, fit, identify, in_known_language
from ratelake.llm.licences import common_templates, licence_statements


def test_chats_keep_the_longest_snapshot(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "<|im_end|> done")]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [*talk[:2], ("user", "other")], 6: [(None, "hi")], 7: [("user", None)], 8: [("user", "")]}
    rows = [("x", t, c, i, r) for c, turns in logged.items() for i, (r, t) in enumerate(turns)]
    rows += [("x", "lost", None, 0, "user"), ("x", "b", 9, None, "user"), ("x", "a", 9, None, "user")]
    turns = spark.createDataFrame(rows, "place string, text string, conv_id long, turn int, role string")
    got = {r.conv_id: r for r in format_chats(turns).collect()}
    assert got.keys() == {3, 5, 6, 7, 8, 9}
    assert (got[3].copies, got[3].n_turns, got[5].copies) == (2, 4, 1)
    start = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n"
    assert got[3].text == start + "more<|im_end|>\n<|im_start|>assistant\n<| im_end|> done<|im_end|>\n"
    assert got[5].text == start + "other<|im_end|>\n"
    assert got[9].text == "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
    parts = sorted((r.part, r.n_turns) for r in format_chats(turns, turns_per_row=3).where("conv_id = 3").collect())
    assert parts == [(0, 3), (1, 1)]
    assert format_chats(turns.limit(0)).count() == 0


def dice(a, b):
    pairs = lambda t: {(x, y) for w in [re.findall(r"[^\W_]+", t.lower())] for x, y in zip(w, w[1:])}
    p, q = pairs(a), pairs(b)
    return 2 * len(p & q) / (len(p) + len(q)) if p or q else 0


def test_licences_match_every_pair(spark):
    rng = random.Random(4)
    templates = [tuple(r) for r in common_templates(spark).collect()]
    lines = [t for _, t in templates] + ["See the file for terms.", "", "word", "Released under the BSD License today."]
    docs = []
    for i in range(80):
        words = rng.choice(lines).split()
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["indeed", "the", "License,"]))
        docs.append((i, " ".join(words)))
    want = set()
    for i, text in docs:
        best = {}
        for passage in [text, *re.split(r"(?<=[.!?:])\s+", text)]:
            score, licence = max((dice(passage, t), name) for name, t in templates)
            best[licence] = max(score, best.get(licence, 0))
        want |= {(i, licence, round(score, 9)) for licence, score in best.items() if score >= 0.8}
    assert 20 < len(want) < 80
    table = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, licence string")
    got = {(r.doc_id, r.licence, round(r.dice, 9)) for r in licence_statements(table, common_templates(spark)).collect()}
    assert got == want


def test_wrapped_and_odd_licence_texts(spark):
    wrapped = "First.\n\nLicensed under the\n  Apache License,\nVersion 2.0.\n\nLast.\nReleased under the MIT License."
    rows = [(1, wrapped), (2, None), (3, ""), (4, "Released under the MIT License.\n" * 3), (None, "released under the mit license")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.licence) for r in licence_statements(table, common_templates(spark)).collect()))
    assert got == [(0, "MIT"), (1, "Apache-2.0"), (1, "MIT"), (4, "MIT")]


def test_licences_in_comments_lines_and_footers(spark):
    templates = [tuple(r) for r in common_templates(spark).collect()]
    mit = max((t for name, t in templates if name == "MIT"), key=len)
    gpl = max((t for name, t in templates if name == "GPL-2.0-or-later"), key=len)

    def block(text, mark):
        parts = text.replace("conditions: ", "conditions:\n").replace("version. ", "version.\n").replace("SOFTWARE. ", "SOFTWARE.\n").split("\n")
        return f"\n{mark}\n".join("\n".join(f"{mark} {line}" for line in textwrap.wrap(p, 70)) for p in ["Copyright 2020 Foo", *parts])

    rows = [
        (1, "/*\n" + block(mit, " *") + "\n */\nint main;"),
        (2, block(gpl, "#") + "\nimport os"),
        (3, "MIT License Copyright (c) 2020 Foo " + mit),
        (4, "(c) 2020 Foo. Licensed under the MIT License. All rights reserved."),
        (5, "(c) 2020 Foo. Not licensed under any terms. All rights reserved."),
    ]
    found = licence_statements(spark.createDataFrame(rows, "doc_id long, text string"), common_templates(spark)).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "GPL-2.0-or-later"), (3, "MIT"), (4, "MIT")}


def test_native_operators_run_no_python(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    turns = spark.read.parquet(f"{sf0001}/conversations.parquet")
    for df in (licence_statements(docs, common_templates(spark)), format_chats(turns)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert in_known_language(docs).count() > 0.97 * docs.count()


def test_copies_and_long_texts_leave_room_to_learn(spark):
    copies = spark.range(200_000).selectExpr("'one text again and again' as text", "'en' as lang")
    texts = [f"text of {a}{b}" for a in "abcde" for b in "vwxyz"]
    others = spark.createDataFrame([(t, "en") for t in texts] + [("lange teksten " * 1000, "nl")], "text string, lang string")
    samples = fit(copies.union(others))
    assert all(t.encode() in samples["en"] for t in [*texts, "one text again and again"])
    assert samples["nl"].startswith(b"lange teksten")


def test_odd_texts_have_no_language(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "doc_id", "lang")
    odd = spark.createDataFrame([(None, 10001, "en"), ("", 10002, "en"), ("12 ½ ² .", 10003, None), (None, None, None)], docs.schema)
    mixed = docs.union(odd).withColumn("score", docs.doc_id)
    got = {r.doc_id: r for r in identify(mixed).where("doc_id > 10000 or doc_id is null").collect()}
    assert {(k, r.lang_pred, r.score) for k, r in got.items()} == {(k, "und", 0.0) for k in (10001, 10002, 10003, None)}
    kept = in_known_language(mixed)
    assert kept.columns == mixed.columns and kept.where("doc_id > 10000 or doc_id is null").count() == 0
    assert {r.lang_pred for r in identify(odd).collect()} == {"und"}
    assert identify(docs.limit(0)).count() == 0
