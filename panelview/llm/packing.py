"""Token sequences packed full with whole documents.

Documents are cut into pieces of a sequence's length only where they are
longer than one. Pieces are dealt by hash into groups of bounded size, and each
group is packed on its own: best fit first, then a local search that moves or
exchanges pieces between the sequences with room left. Every step of the search
raises the sum of squared fills, so nearly empty sequences run dry and go.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.llm.word_tokens import text_slices, word_tokens

SEQUENCE = 2048
END_ID = 0
BYTES_PER_GROUP = 12 << 20


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Bins of item numbers: every item, the largest first, goes to the fullest bin that takes it."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    rooms: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at == len(rooms):
            left, place = room - size, len(bins)
            bins.append([item])
        else:
            free = rooms[at]
            place = open_bins[free].pop()
            if not open_bins[free]:
                rooms.pop(at)
            bins[place].append(item)
            left = free - size
        if left:
            if not open_bins[left]:
                insort(rooms, left)
            open_bins[left].append(place)
    return bins


class _Bin:
    """Items of one underfull bin, found by size."""

    def __init__(self, items: list[int], sizes: list[int], room: int):
        self.items = sorted((sizes[i], i) for i in items)
        self.free = room - sum(s for s, _ in self.items)

    def take(self, at: int) -> tuple[int, int]:
        item = self.items.pop(at)
        self.free += item[0]
        return item

    def put(self, item: tuple[int, int]) -> None:
        insort(self.items, item)
        self.free -= item[0]


def _fill(full: _Bin, low: _Bin) -> bool:
    """One step that makes ``full`` fuller at the cost of ``low``, which is no fuller: a move or an exchange.

    Tries to move an item, then to give one smaller item for a larger one, then
    two smaller ones for a larger one; of the first kind that works it takes the
    step that leaves the least room.
    """
    free = full.free
    if (at := bisect_left(low.items, (free + 1, -1))) > 0:
        full.put(low.take(at - 1))
        return True
    best = (0, None)
    for k, (size, _) in enumerate(full.items):
        at = bisect_left(low.items, (size + free + 1, -1)) - 1
        if at >= 0 and (gain := low.items[at][0] - size) > best[0]:
            best = (gain, (at, [k]))
    if best[1] is None:
        for k, (one, _) in enumerate(full.items):
            for m in range(k):
                both = one + full.items[m][0]
                at = bisect_left(low.items, (both + free + 1, -1)) - 1
                if at >= 0 and (gain := low.items[at][0] - both) > best[0]:
                    best = (gain, (at, [k, m]))
    if best[1] is None:
        return False
    at, given = best[1]
    larger, smaller = low.take(at), [full.take(k) for k in given]
    full.put(larger)
    for item in smaller:
        low.put(item)
    return True


def improve(bins: list[list[int]], sizes: list[int], room: int) -> list[list[int]]:
    """Fewer or equally many bins, after a local search between the underfull ones.

    The emptiest bin is worked on until no other underfull bin gains from it or
    it is empty, then the next one. Each step raises the sum of squared fills,
    which is bounded, so the search ends.
    """
    done = [b for b in bins if sum(sizes[i] for i in b) == room]
    rest = [_Bin(b, sizes, room) for b in bins if sum(sizes[i] for i in b) < room]
    while rest:
        rest.sort(key=lambda b: -b.free)
        low = rest.pop(0)
        for other in reversed(rest):
            while low.items and other.free and low.free >= other.free and _fill(other, low):
                pass
            if not low.items:
                break
        done += [[i for _, i in b.items] for b in rest if not b.free]
        rest = [b for b in rest if b.free]
        if low.items:
            done.append([i for _, i in low.items])
    return done


def tokenised_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's ids and a closing id 0, cut where longer than ``sequence``.

    ``ids`` holds them as little-endian unsigned 32-bit integers. A null or empty
    text is one piece with the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, starts = tokens.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], END_ID).astype("<u4")
            starts = starts + np.arange(len(starts))
            length = np.diff(starts)
            pieces = -(-length // sequence)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sizes = np.minimum(length[row] - piece * sequence, sequence)
            ends = np.r_[0, np.cumsum(sizes)] * 4
            data = pa.Array.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
            )
            doc = batch.column("doc_id").take(pa.array(row))
            columns = [doc, pa.array(piece.astype(np.int32)), pa.array(piece * sequence), pa.array(sizes), data.cast(pa.binary())]
            for i in range(0, len(row), 4096):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(i, 4096) for c in columns], names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, group_bytes: int = BYTES_PER_GROUP) -> DataFrame:
    """Pieces of all ``docs`` with their place: doc_id, piece, start, length, ids, sequence_id and offset.

    ``tokenizer`` is the path of a word-end BPE vocabulary. Sequences hold at most
    ``sequence`` ids without gaps. Null and empty texts, null ids and repeated rows
    are packed like any other row; other columns are ignored. ``group_bytes`` of
    text are packed together, which leaves about one sequence with room a group.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece", "length"], ignore_index=True)
        sizes = part.length.tolist()
        bins = improve(best_fit(sizes, sequence), sizes, sequence)
        order = np.array([i for b in bins for i in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        part = part.iloc[order].reset_index(drop=True)
        before = np.cumsum(part.length) - part.length
        part["offset"] = before - before.groupby(number).transform("first")
        part["sequence_id"] = number * groups + part.group
        return part[["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]]

    pieces = tokenised_pieces(docs, tokenizer, sequence)
    # Pieces without a doc_id are told apart by their tokens, so that they spread over the groups too.
    own = F.coalesce("doc_id", F.xxhash64("ids"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(own, "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
