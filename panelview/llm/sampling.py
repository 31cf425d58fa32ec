"""Sampled subword segmentations of texts, reproducible and lossless.

All ways to write a word in the vocabulary's pieces form a lattice. A forward
pass sums the probability of reaching each character, a backward pass then
draws pieces from the end to the start in proportion to it, which samples whole
segmentations with their exact probability. Draws depend on the row's key, the
word's place and the step only, never on partitions or batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelview.llm.word_tokens import spread, text_slices

CODE_POINTS = 21
TEXT_AT_ONCE = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers scattered evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceLattice:
    """Lattices of words over the pieces of the SentencePiece model at ``path``.

    BPE models rank their pieces by frequency but store no probabilities, so a
    piece's is taken as 1 / rank, to the power ``sharpness``. Characters that are no
    piece are written in byte pieces.
    """

    def __init__(self, path: str, sharpness: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [b""] * model.get_piece_size()
        self.byte_ids = [0] * 256
        prefixes, pieces = {"": 0}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                # A space stands for the mark of a word's start: no word holds one, but a text may hold the mark itself.
                piece = piece.replace("▁", " ")
                self.bytes[i] = piece.encode()
                if " " not in piece[1:]:
                    for n in range(1, len(piece) + 1):
                        prefixes.setdefault(piece[:n], len(prefixes))
                    pieces[prefixes[piece]] = (i, -sharpness * np.log(1 - model.get_score(i)) - np.log(10))
        steps = sorted((prefixes[p[:-1]] << CODE_POINTS | ord(p[-1]), n) for p, n in prefixes.items() if p)
        self.steps, self.next = np.array(steps, np.int64).T.copy()
        self.piece = np.array([pieces.get(n, (-1, 0))[0] for n in range(len(prefixes))])
        self.weight = np.array([pieces.get(n, (-1, 0))[1] for n in range(len(prefixes))])
        self.spelled_weight = -np.log(10 * model.get_piece_size())

    def _arcs(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, length, piece, log weight) of all pieces in a run of words; ``left`` counts letters to each word's end.

        A letter that is no piece gives one arc with the negative number -1 - code point.
        """
        found = []
        start, state, n = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0
        while len(start):
            key = state << CODE_POINTS | letters[start + n]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            goes = self.steps[at] == key
            n += 1
            if n == 1:
                alone = np.ones(len(letters), bool)
                alone[start[goes]] = self.piece[self.next[at[goes]]] < 0
                odd = np.flatnonzero(alone)
                found.append((odd, np.ones_like(odd), -1 - letters[odd], np.full(len(odd), self.spelled_weight)))
            start, state = start[goes], self.next[at[goes]]
            whole = self.piece[state] >= 0
            ends = state[whole]
            found.append((start[whole], np.full(len(ends), n), self.piece[ends], self.weight[ends]))
            more = left[start] > n
            start, state = start[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of one sampled segmentation of each text, one after another, and where each text's begin, with the end."""
        parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        words = parts.values.dictionary_encode()
        if not len(words):
            return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        size = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64) + 1
        joined = " " + " ".join(words.dictionary.to_pylist())
        letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(size)), size)
        offset = spread(np.zeros(len(size), np.int64), size)
        start, length, piece, weight = self._arcs(letters, size[word] - offset)

        # Forward: each word has a node before every letter and one at its end.
        order = np.argsort(offset[start], kind="stable")
        begin = (start + word[start])[order]
        end, piece, weight = begin + length[order], piece[order], weight[order]
        reached = np.full(len(letters) + len(size), -np.inf)
        first_node = np.cumsum(size) - size + np.arange(len(size))
        reached[first_node] = 0
        turns = np.r_[0, np.cumsum(np.bincount(offset[start]))]
        for a, b in zip(turns, turns[1:]):
            np.logaddexp.at(reached, end[a:b], reached[begin[a:b]] + weight[a:b])
        share = np.exp(reached[begin] + weight - reached[end])

        # Arcs in order of end node + share, so that one search finds the arc of a draw.
        order = np.argsort(end, kind="stable")
        begin, end, piece, share = begin[order], end[order], piece[order], share[order]
        last = np.flatnonzero(np.r_[end[1:] != end[:-1], True])
        total = np.cumsum(share)
        before = np.r_[0, total[last[:-1]]]
        upto = end + np.minimum(total - np.repeat(before, np.diff(np.r_[-1, last])), 1)
        upto[last] = end[last] + 1

        # Backward: one piece of every word occurrence at a time.
        code = words.indices.to_numpy()
        bounds = parts.offsets.to_numpy()
        counts = np.diff(bounds)
        place = spread(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
        seed = mixed(np.repeat(keys.astype(np.int64).view(np.uint64), counts) + mixed(place))
        home, node = first_node[code], (first_node + size)[code]
        active, steps, drawn = np.arange(len(code)), np.zeros(len(code), np.int64), []
        while len(active):
            draw = (mixed(seed[active] + np.uint64(len(drawn) + 1)) >> np.uint64(11)) * 2.0**-53
            arc = np.searchsorted(upto, node[active] + draw, side="right")
            drawn.append((active, piece[arc]))
            steps[active] += 1
            node[active] = begin[arc]
            active = active[begin[arc] != home[active]]
        ends = np.cumsum(steps)
        ids = np.empty(int(ends[-1]), np.int64)
        for n, (rows, pieces) in enumerate(drawn):
            ids[ends[rows] - 1 - n] = pieces
        return self._spelled(ids, np.r_[0, ends][bounds])

    def _spelled(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with each negative one replaced by the byte pieces of its character."""
        odd = np.flatnonzero(ids < 0)
        if not len(odd):
            return ids, starts
        coded = [[self.byte_ids[b] for b in chr(-1 - c).encode()] for c in ids[odd].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = [len(c) for c in coded]
        begins, whole = np.r_[0, np.cumsum(sizes)], np.repeat(ids, sizes)
        whole[spread(begins[odd], sizes[odd])] = [i for c in coded for i in c]
        return whole, begins[starts]

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts that lists of ids came from."""
        sizes = np.array([len(b) for b in self.bytes])
        ids, counts = pieces.flatten().to_numpy(), pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()
        letters = np.frombuffer(b"".join(self.bytes), np.uint8)[spread((np.cumsum(sizes) - sizes)[ids], sizes[ids])]
        ends = np.r_[0, np.cumsum(sizes[ids])][np.r_[0, np.cumsum(counts)]]
        # Each text begins with the mark of a word's start, which is not part of it.
        marked = np.diff(ends) > 0
        letters, ends = np.delete(letters, ends[:-1][marked]), ends - np.r_[0, np.cumsum(marked)]
        buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)]
        texts = pa.Array.from_buffers(pa.string(), len(pieces), buffers)
        return pc.if_else(pieces.is_valid(), texts, None)


@cache
def piece_lattice(path: str, sharpness: float) -> PieceLattice:
    """The lattice builder for the model at ``path``, made once a process."""
    return PieceLattice(path, sharpness)


def with_sampled_pieces(docs: DataFrame, model: str, key: str = "doc_id", sharpness: float = 1.0) -> DataFrame:
    """``docs`` with the piece ids of one sampled segmentation of ``text`` in column ``pieces``.

    The sample depends on the value of column ``key`` and the text alone. Null and
    empty texts give the start mark alone. Higher ``sharpness`` favours frequent
    pieces. A column called pieces is replaced.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, sharpness)
        for batch in batches:
            for part in text_slices(batch, most=TEXT_AT_ONCE):
                ids, starts = lattice.sample(part["text"], part.column(len(kept)).to_numpy())
                pieces = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pieces], names=[*kept, "pieces"])

    rows = docs.drop("pieces")
    kept = rows.columns
    schema = T.StructType([*rows.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return rows.select("*", F.xxhash64(key)).mapInArrow(sample, schema)


def with_decoded_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with the text that the ids in column ``pieces`` came from in column ``decoded``; null for null.

    A column called decoded is replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, 1.0)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, lattice.decode(part["pieces"])], names=[*kept, "decoded"])

    rows = docs.drop("decoded")
    kept = rows.columns
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
