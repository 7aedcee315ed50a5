"""The transducer against the tiktoken library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import transducer
from ratelake.llm.transducer import PATTERN, Transducer, default_ranks, encode_texts, read_ranks


@pytest.fixture(scope="module")
def pair():
    with open(default_ranks(), "rb") as f:
        ranks = read_ranks(f.read())
    return Transducer(ranks), tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def ids(own, text):
    return np.frombuffer(b"".join(own.encode(text)), np.uint32).tolist()


LONG = ["a" * 9000, "ab" * 5000, "thethe" * 900, "=-" * 3000, "é" * 3000 + "x" * 3000, "-" * 999 + "=" * 999, " " * 5000, "12345" * 800]
ODD = ["", " ", "a ", " \n a", "a  b   <|endoftext|>  c", "it's   I'LL x  y", "😀½ñ́\x00\x1c\x85", "\r\n\r\n \tx", "Привет, мир! 你好世界 สวัสดี"]


@pytest.mark.parametrize("text", LONG + ODD)
def test_same_ids_and_round_trip(pair, text):
    own, library = pair
    assert ids(own, text) == library.encode_ordinary(text)
    assert "".join(own.decode(b"".join(own.encode(text)))) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aeht  \n.'s"), st.characters(exclude_categories=["Cs"]))))
def test_same_ids_for_any_text(pair, text):
    own, library = pair
    assert ids(own, text) == library.encode_ordinary(text)


def test_forgetting_transitions_changes_nothing(pair, monkeypatch):
    own, library = pair
    monkeypatch.setattr(transducer, "TRANSITIONS", 7)
    monkeypatch.setattr(transducer, "WORDS", 2)
    text = "undeterminable interoperability is not floccinaucinihilipilification, nor antidisestablishmentarianism"
    assert ids(own, text) == library.encode_ordinary(text)


def test_tokens_leave_before_a_word_ends(pair):
    own, _ = pair
    state, sizes = own.feed(0, b"thequick" * 2000)
    assert len(sizes) > 4000 and len(own.rest(state)) < 4 * 33


def test_cut_characters_decode_to_replacements(pair):
    own, library = pair
    whole = library.encode_ordinary("é😀")
    for cut in (whole[1:], whole[:-1], whole[::-1]):
        assert "".join(own.decode(np.array(cut, np.uint32).tobytes())) == library.decode(cut, errors="replace")


def test_rows(spark):
    rows = [(None, 1, 5), ("", 2, 5), ("one two", 3, 5), ("one two", 3, 5)]
    got = encode_texts(spark.createDataFrame(rows, "text string, doc_id long, ids int"), default_ranks()).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    for r in got:
        assert r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(b"one two" if r.doc_id == 3 else b"").hexdigest()
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), default_ranks()).count() == 0
