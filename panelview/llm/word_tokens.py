"""Fast token ids for a lower-casing BPE vocabulary with word ends.

Such a tokenizer drops white space and never joins what it separates, so a
text's ids are those of its chunks between white space. Each process encodes
every different chunk once and looks the others up.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_CHUNKS = 500_000
CHUNKS_AT_ONCE = 50_000
TEXT_AT_ONCE = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``column`` holds about ``most`` bytes, or one longer text."""
    group = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class _Codes(dict):
    """Numbers for chunks in order of first use."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        return code


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run of ``counts`` items, one run after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


class WordTokens:
    """Ids of texts under the ``tokenizers`` file at ``path``, without special tokens around them.

    The BPE merges run in tiktoken on the same vocabulary: a space, which no
    word holds, stands for the word end.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        end = spec["model"]["end_of_word_suffix"]
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        ranks = {bytes(byte[c] for c in t.removesuffix(end)) + b" " * t.endswith(end): i for t, i in vocabulary.items()}
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(end)]] = True
        self.bpe = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    @cached_property
    def whole(self):
        """The tokenizer itself, for texts that spell out special tokens."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.codes = _Codes()
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(1 << 20, np.int64)

    def _spaced(self, chunk: str) -> str:
        """The chunk's words in normal form, each with a space after it."""
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return f"{chunk} " if chunk.isalpha() else self.words.sub(r"\g<0> ", chunk)

    def _learn(self, fresh: list[str], known: int) -> None:
        """Keep the ids of the chunks numbered from ``known`` on."""
        self.starts = _grown(self.starts, known + len(fresh) + 1)
        for i in range(0, len(fresh), CHUNKS_AT_ONCE):
            spaced = [self._spaced(c) for c in fresh[i : i + CHUNKS_AT_ONCE]]
            ids = np.array(self.bpe.encode_ordinary("".join(spaced)), np.uint32)
            word_ends = np.r_[0, np.flatnonzero(self.ends_word[ids]) + 1]
            at, base = known + i, self.starts[known + i]
            self.starts[at + 1 : at + 1 + len(spaced)] = base + word_ends[np.cumsum([s.count(" ") for s in spaced])]
            self.ids = _grown(self.ids, base + len(ids))
            self.ids[base : base + len(ids)] = ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (null counts as empty) one after another, and where each text's begin, with the end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.ascii_split_whitespace(texts)
        chunks = parts.values.dictionary_encode()
        different = chunks.dictionary.to_pylist()
        if len(self.codes) > MOST_CHUNKS:
            self._forget()
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, different), np.int64, len(different))
        if len(self.codes) > known:
            self._learn([c for c, n in zip(different, codes.tolist()) if n >= known], known)
        codes = codes[chunks.indices.to_numpy()]
        counts = self.starts[codes + 1] - self.starts[codes]
        ids = self.ids[spread(self.starts[codes], counts)]
        starts = np.r_[0, np.cumsum(counts)][parts.offsets.to_numpy()]
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if marked.any():
            each = [ids[a:b] for a, b in zip(starts, starts[1:])]
            for i in np.flatnonzero(marked):
                each[i] = np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, starts = np.concatenate(each), np.r_[0, np.cumsum([len(e) for e in each])]
        return ids, starts


@cache
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, loaded once a process."""
    return WordTokens(path)
