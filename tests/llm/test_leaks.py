"""Benchmark questions found in made-up texts, copied or with other values."""

from __future__ import annotations

import random

from ratelake.llm.leaks import find_leaks, without_leaks

QUESTION = (
    "If Alice buys 12 apples and 5 pears at the market on Monday, and gives 5 pears to Peter, how many pieces of fruit does"
    " Alice carry home after walking 3 miles?"
)
OTHER = QUESTION.replace("Alice", "Maria").replace("12", "40").replace("Peter", "Hugo").replace("miles", "km").replace("5 pears", "7 pears")


def tables(spark, docs, items):
    return (
        spark.createDataFrame([(t, d, 3, "x") for d, t in docs], "text string, doc_id long, place int, hash string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def noise(seed, n=300):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "a", "pears", "apples", "if", "how", "many", "gives", "at"]) + rng.choice(["", ",", "."]) for _ in range(n))


def test_copies_and_other_values(spark):
    broken = OTHER.replace("gives 7 pears", "gives 9 pears")
    docs = [
        (1, noise(1) + " " + QUESTION + " " + noise(2)),
        (2, noise(3) + " " + OTHER),
        (3, broken),
        (4, noise(4)),
        (5, None),
        (6, ""),
        (7, QUESTION.upper()),
        (2, noise(3) + " " + OTHER),
        (None, QUESTION),
        (8, " ".join(QUESTION.split()[:10])),
        (9, "What is the sum of all even numbers here"),
    ]
    items = [(10, QUESTION), (11, None), (12, "Too short"), (13, "what is the sum of all even numbers here")]
    docs, items = tables(spark, docs, items)
    got = {(r.doc_id, r.item_id): (r.n_words, r.exact) for r in find_leaks(docs, items).collect()}
    assert got.keys() == {(1, 10), (2, 10), (7, 10), (None, 10), (9, 13)}
    assert got[1, 10][1] and not got[2, 10][1]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 8]


def test_questions_without_usable_windows(spark):
    items = [
        (1, "What is the capital of France?"),
        (2, "Evaluate 12 + 7 * 3 - 5 / 2 + 9 * 4"),
        (3, "中国的首都是哪里？"),
        (4, "...?"),
        (5, "เมืองหลวง"),
    ]
    docs = [
        (1, noise(1) + " what is the capital of FRANCE " + noise(2) + " What is the capital of France?"),
        (2, "Now evaluate 12 + 7 * 3 - 5 / 2 + 9 * 4."),
        (3, "问题：中国的首都是哪里？北京。"),
        (4, "What is the capital of Spain? Evaluate 12 + 7 * 3 - 5 / 2 + 9 * 8. 中国的首都是北京。"),
        (5, "ชื่อเมืองหลวงคือ"),
    ]
    found = find_leaks(*tables(spark, docs, items)).collect()
    assert {(r.doc_id, r.item_id, r.n_words) for r in found} == {(1, 1, 6), (2, 2, 8), (3, 3, 8), (5, 5, 9)}


def test_long_copies_with_one_changed_value(spark):
    question = QUESTION + " Explain each step of the way in full sentences and then write the final answer on a line of its own."
    changed = question.replace("gives 5 pears", "gives 6 pears")
    chinese = "小明在星期一去市场买了苹果和梨，然后把其中的一些梨送给了他的好朋友，请问他最后带回家多少水果？"
    docs = [(1, noise(1) + " " + changed), (2, chinese[:30]), (3, chinese[:16])]
    found = find_leaks(*tables(spark, docs, [(1, question), (2, chinese)])).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_values_written_in_other_ways(spark):
    question = "When Alice has paid 900 euros for the old red car she still owes 40 euros to Peter and wants to know how much she has left"
    other = question.replace("Alice", "Mary Ann").replace("900", "1,250").replace("40", "2.5").replace("Peter", "Hugo van Dam")
    part = " ".join(question.split()[:16])
    docs = [(1, other), (2, noise(2) + " " + part.upper()), (3, part.lower() + " " + noise(3)), (4, " ".join(question.split()[:10]).upper())]
    found = find_leaks(*tables(spark, docs, [(1, question)])).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, False), (2, True), (3, True)}


def test_empty_tables(spark):
    docs, items = tables(spark, [], [])
    assert find_leaks(docs, items).count() == 0
    docs, items = tables(spark, [(1, QUESTION)], [])
    assert without_leaks(docs, items).count() == 1
