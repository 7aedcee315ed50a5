"""The codec against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratelake.llm.bpe import codec, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair(path):
    with open(path, "rb") as f:
        return codec(f.read()), Tokenizer.from_file(path)


LONG = ["a" * 9000, "ab" * 5000, "thethe" * 900, "=-" * 3000, "é" * 3000 + "x" * 3000, "-" * 999 + "=" * 999, " " * 5000, "12345" * 800]
ODD = ["", " ", "a ", " \n a", "a  b   <|endoftext|>  c <|endoftext|>", "it's   I'LL x  y", "😀½ñ́\x00\x1c\x85", "\r\n\r\n \tx"]


@pytest.mark.parametrize("text", LONG + ODD)
def test_same_ids_and_round_trip(pair, text):
    own, library = pair
    packed = b"".join(own.encode(text))
    ids = np.frombuffer(packed, "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(own.decode(packed)) == text == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aeht  \n.'s"), st.characters(exclude_categories=["Cs"]))))
def test_same_ids_for_any_text(pair, text):
    own, library = pair
    assert np.frombuffer(b"".join(own.encode(text)), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_are_emitted_before_their_end(pair):
    own, _ = pair
    parts = list(own.stream(b"thequick" * 2000))
    assert len(parts) > 5 and max(map(len, parts)) < 5000


def test_broken_characters_decode_as_the_library_does(pair):
    own, library = pair
    ids = library.encode("é😀", add_special_tokens=False).ids
    for cut in (ids[1:], ids[:-1], ids[::-1]):
        assert "".join(own.decode(np.array(cut, "<u4").tobytes())) == library.decode(cut, skip_special_tokens=False)


def test_rows(spark, path):
    rows = [(None, 1, 5), ("", 2, 5), ("one two", 3, 5), ("one two", 3, 5), ("x", None, 5)]
    got = encode_texts(spark.createDataFrame(rows, "text string, doc_id long, ids int"), path).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2)]
    for r in got:
        assert r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == {1: empty, 2: empty, 3: hashlib.sha256(b"one two").hexdigest()}.get(r.doc_id, hashlib.sha256(b"x").hexdigest())
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
