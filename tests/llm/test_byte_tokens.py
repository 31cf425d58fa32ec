"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from panelview.llm.byte_tokens import PATTERN, byte_tokens, merged, with_decoded_bytes, with_token_ids
from panelview.llm.jobs import tokenizer_path

RANKS = tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_tokens(RANKS).ranks, special_tokens={})


def test_ids_equal_those_of_the_library(library):
    # Made-up strings; some of their characters are letters in newer versions of Unicode only.
    random.seed(3)
    letters = [*"aab'st 12\n\t  .,LLéß中文ǅ", "<|endoftext|>", *map(chr, [0x558, 0x88F, 0x11DE0, 0x1F600, 0x301, 0xA0, 0x85, 0x1C])]
    for _ in range(20_000):
        text = "".join(random.choices(letters, k=random.randint(0, 30)))
        assert byte_tokens(RANKS).encode(text) == np.array(library.encode_ordinary(text), "<u4").tobytes(), repr(text)


@pytest.mark.parametrize("text", ["a" * 100_000, "ab" * 30_000, " " * 50_001 + "x"])
def test_long_pieces(library, text):
    assert byte_tokens(RANKS).encode(text) == np.array(library.encode_ordinary(text), "<u4").tobytes()


def test_leftmost_of_equal_ranks_merges_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aab": 3}
    assert merged(b"aaa", ranks) == [2, 0]
    assert merged(b"aaab", ranks) == [2, 0, 1]
    assert merged(b"aabaa", ranks) == [3, 2]


def test_rows_keep_their_columns_and_decode_to_their_text(spark):
    rows = [(1, "Plain text, twice.", "x"), (1, "Plain text, twice.", "x"), (2, "", "y"), (None, None, None), (4, "\u0000 ퟿\n", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = with_decoded_bytes(with_token_ids(docs, RANKS), RANKS)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted(bytes(r.decoded).decode() for r in out.collect()) == sorted(t or "" for _, t, _ in rows)
    assert with_token_ids(docs.limit(0), RANKS).count() == 0
    unknown = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert with_decoded_bytes(unknown, RANKS).first().decoded is None
