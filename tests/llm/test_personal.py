"""Personal data spans: the patterns against plain regular expressions, the
trained model on sentences it has not seen. All data here is made up."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm.personal import KINDS, all_spans, find_personal_data, listed, tagger, well_formed


def plain(text):
    """The patterns as one would write them, with no care for speed."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]

    def card(s):
        d = digits(s)
        twice = [x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d[::-1])]
        return 14 <= len(d) <= 19 and sum(twice) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", card),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m[0]))


SAMPLES = [
    "a@b.c@d.e x@y @z.q a..b@c-d.e.f. é@b.co",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3 01.1.1.255",
    "4111111111111111 4111 1111-1111 1111 4111  1111 49927398716 4929348385146306",
    "+1 (714) 555-9345 +1 2 +123456789012345678 ++49 30 901820 1",
]


@pytest.mark.parametrize("text", SAMPLES)
def test_samples(text):
    assert well_formed(text) == plain(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="0123456789.-+@ ()ab1", max_size=60))
def test_patterns(text):
    assert well_formed(text) == plain(text)
    base, spans = all_spans([text])[0]
    assert set(base) <= set(spans)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 100_000, "a@" * 100_000, "1." * 100_000):
        all_spans([text])


def test_model_adds_what_patterns_miss():
    text = "Please call (312) 555-0175 or write to kim.park@site.example. In 2019 we sold 35 of 1,200."
    base, spans = all_spans([text])[0]
    assert [(KINDS[k], text[a:b]) for a, k, b in spans] == [("phone", "(312) 555-0175"), ("email", "kim.park@site.example")]
    assert [KINDS[k] for _, k, _ in base] == ["email"]
    clean = ["Chapter 12 has 30 pages and 4 tables.", "On 2024-05-06, version 3.2.1 came out.", "Nothing here.", 'id = "77de68daecd823babbb58edb1c8e14d7106e83bb"']
    assert [s for _, s in all_spans(clean)] == [[], [], [], []]


def test_added_spans_keep_the_number_rules():
    # Made-up numbers: a card number with a wrong check digit, and too short a phone number.
    assert all_spans(["Card 4929 3483 8514 6307 or 4929348385146307.", "Call (312) 55 now."]) == [([], []), ([], [])]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_viterbi_equals_trying_all_labellings(size):
    model = tagger()
    chunks = ["+1", "(212)", "555-0147", "4111", "10.0.0.1", "a@b.example", "2019"]
    for begin in range(len(chunks) - size + 1):
        run = chunks[begin : begin + size]
        scores = model._scores([run])[0][0]
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) + sum(model.moves[a, b] for a, b in pairwise(path))
        assert value(model.tag([run])[0]) == pytest.approx(max(map(value, product(range(len(KINDS) + 1), repeat=size))))


def test_rows(spark):
    rows = [("x a@b.cd", 1, "z"), (None, 2, "z"), ("", None, "z"), ("x a@b.cd", 1, "z")]
    got = find_personal_data(spark.createDataFrame(rows, "text string, doc_id long, spans string")).collect()
    none = hashlib.sha256(b"").hexdigest()
    one = hashlib.sha256(b"email:2:8").hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 1, 0, 0, 0, one, "email:2:8")] * 2 + [(2, 0, 0, 0, 0, none, ""), (None, 0, 0, 0, 0, none, "")], key=str
    )
    assert listed([]) == ""
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
