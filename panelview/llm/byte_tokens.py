"""Byte-level BPE: encode texts with the merge ranks of a vocabulary, and decode ids to bytes.

A split pattern cuts a text into pieces. Within a piece a segment tree over
the byte positions keeps the lowest rank of any two neighbouring tokens, the
leftmost where ranks tie. A merge changes three positions at most, each in a
logarithmic number of steps, so that a piece of any length stays affordable.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelview.llm.word_tokens import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_PIECES = 1_000_000
LONGEST_KEPT = 64
# A rank and a position share one integer, so that the smaller one is the lower rank, then the leftmost.
PLACES = 40
NO_PAIR = 1 << 80


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` after every merge that ``ranks`` allow, lowest rank first, leftmost first among equals."""
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i : i + 2])) is not None:
            tree[leaves + i] = rank << PLACES | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    # Where the live token that starts at a position ends, and where the one before it starts.
    end, before = list(range(1, n + 1)), list(range(-1, n))

    def update(start: int, stop: int) -> None:
        """Set the pair that starts at ``start`` to the one ending at ``stop`` (0: no pair) and mend the tree above."""
        rank = ranks.get(piece[start:stop]) if stop else None
        node = leaves + start
        lowest = tree[node] = NO_PAIR if rank is None else rank << PLACES | start
        while node > 1:
            beside = tree[node ^ 1]
            if beside < lowest:
                lowest = beside
            node >>= 1
            if tree[node] == lowest:
                return
            tree[node] = lowest

    while (best := tree[1]) != NO_PAIR:
        start = best & ((1 << PLACES) - 1)
        gone = end[start]
        end[start] = stop = end[gone]
        before[stop] = start
        update(gone, 0)
        update(start, end[stop] if stop < n else 0)
        if start:
            update(before[start], stop)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Splitter:
    """Cuts texts into the matches of a pattern, with the letters and numbers that tiktoken knows.

    The engines of ``regex`` and tiktoken follow different versions of Unicode. Texts
    that hold a character on which they differ are cut by a pattern that spells it out.
    """

    def __init__(self, pattern: str):
        import regex
        import tiktoken

        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        single = {bytes([b]): b for b in range(256)}
        self.disputed = set()
        exact = pattern
        for name in (r"\p{L}", r"\p{N}"):
            found = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
            known, here = set(bytes(found).decode()), set(regex.findall(name, every))
            self.disputed |= known ^ here
            exact = exact.replace(name, f"[[{name}{''.join(known - here)}]--[{''.join(here - known)}]]" if here - known else f"[{name}{''.join(known - here)}]")
        self.usual, self.exact = regex.compile(pattern), regex.compile(exact, regex.V1)

    def __call__(self, text: str) -> list[str]:
        usual = text.isascii() or self.disputed.isdisjoint(text)
        return (self.usual if usual else self.exact).findall(text)


class ByteTokens(dict):
    """The ids of every piece met so far, as little-endian unsigned 32-bit integers, and the way back to bytes."""

    def __init__(self, path: str, pattern: str):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = Splitter(pattern)

    def __missing__(self, piece: str) -> bytes:
        coded = piece.encode()
        known = self.ranks.get(coded)
        ids = np.array(merged(coded, self.ranks) if known is None else [known], "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text or "")))

    def decode(self, ids: bytes | None) -> bytes | None:
        return None if ids is None else b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def byte_tokens(path: str, pattern: str = PATTERN) -> ByteTokens:
    """The vocabulary at ``path``, loaded once a process."""
    return ByteTokens(path, pattern)


def with_token_ids(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the ids of ``text`` in column ``ids``, as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a vocabulary file with a token in base64 and its rank on
    each line; all single bytes are among them. Null and empty texts give no ids. The
    names of special tokens are ordinary text. A column called ids is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks, pattern)
        for part in (part for batch in batches for part in text_slices(batch)):
            ids = pa.array(map(tokens.encode, part["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*kept, "ids"])

    rows = docs.drop("ids")
    kept = rows.columns
    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField("ids", T.BinaryType())]))


def with_decoded_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the bytes that the ids in column ``ids`` stand for in column ``decoded``; null for null.

    A column called decoded is replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks)
        for part in (part for batch in batches for part in text_slices(batch, "ids")):
            texts = pa.array(map(tokens.decode, part["ids"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*kept, "decoded"])

    rows = docs.drop("decoded")
    kept = rows.columns
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))
