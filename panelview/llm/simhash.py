"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

A fingerprint holds the majority bits of the hashes of a text's word shingles.
Two fingerprints that differ in at most ``r`` bits agree on at least two of
``r + 2`` bit blocks, so every fingerprint goes to one shard for each pair of
blocks and any two linked fingerprints meet in a shard. Each shard is a
BK-tree (children keyed by their integer distance to the parent), searched
along the edges within the radius only. Shards reach their tasks by shuffle,
since trees grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.llm.components import connected_components, local_roots
from panelview.llm.storage import stored

HASH_SEED = 42
FRONTIER = 1 << 20


def fingerprint_of(text: bytes | None, width: int) -> int:
    """Majority bits of the XXH64 hashes of a UTF-8 text's shingles of ``width`` words, as a signed integer.

    ASCII letters count as lower case and words end at ASCII white space. A
    text of fewer words is one shingle; a text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = b" ".join((text or b"").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    if len(gaps) < width:
        hashes = [xxh64_intdigest(words, HASH_SEED)]
    else:
        starts = [0, *(gaps[: len(gaps) - width + 2] + 1).tolist()]
        ends = [*gaps[width - 1 :].tolist(), len(words)]
        hashes = [xxh64_intdigest(words[a:b], HASH_SEED) for a, b in zip(starts, ends)]
    count = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[i : i + (1 << 16)], "<u8")
        count += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(count * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit SimHash of ``text`` (null counts as empty) in column ``into``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return docs.withColumn(into, simhash(F.col(text).cast("binary")))


class BKForest:
    """BK-trees over 64-bit values, one for each shard, built and searched level by level.

    ``shards`` and ``values`` are aligned; equal shards lie together, and no
    value occurs twice in a shard.
    """

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        first = np.r_[True, shards[1:] != shards[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        edge, child = [], []
        at, rest = self.root.copy(), np.flatnonzero(~first)
        while len(rest):
            key = at[rest] * 65 + np.bitwise_count(values[rest] ^ values[at[rest]])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            edge.append(key[new])
            child.append(rest[new])
            at[rest] = rest[new][np.cumsum(new) - 1]
            rest = rest[~new]
        edges, children = np.concatenate(edge or [[]]).astype(np.int64), np.concatenate(child or [[]]).astype(np.int64)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of index pairs of one shard whose values differ in at most ``radius`` bits, each pair once."""
        everyone = np.arange(len(self.values))
        todo = [(everyone[i : i + FRONTIER], self.root[i : i + FRONTIER]) for i in range(0, len(everyone), FRONTIER)]
        while todo:
            asker, node = todo.pop()
            apart = np.bitwise_count(self.values[asker] ^ self.values[node]).astype(np.int64)
            hit = (apart <= radius) & (asker > node)
            if hit.any():
                yield asker[hit], node[hit]
            lo = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            hi = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            ways = hi - lo
            for part in _parts(ways, FRONTIER):
                n, start = ways[part], lo[part]
                if total := int(n.sum()):
                    nth = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                    todo.append((np.repeat(asker[part], n), self.children[np.repeat(start, n) + nth]))


def _parts(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of ``weights`` that sum to about ``most`` each."""
    if len(weights):
        group = np.cumsum(weights) // most
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(weights)]
        yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (node, fingerprint) within ``radius`` bits of each other.

    Fingerprints must be distinct. A shard returns a link from each of its
    nodes to the smallest one it reaches there, so the output stays in
    proportion to the input however dense a group of near copies is.
    """
    width = -(-64 // (radius + 2))
    blocks = [((1 << min(64, (i + 1) * width)) - 1) ^ ((1 << (i * width)) - 1) for i in range(radius + 2)]
    shards = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(a | b).astype(np.int64)))))
        for n, (a, b) in enumerate(combinations(blocks, 2))
    ]
    dealt = prints.select("node", "fingerprint", F.explode(F.array(*shards)).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, value, node in _whole_shards(batches):
            same = np.r_[False, shard[1:] == shard[:-1]]
            shared = same | np.r_[same[1:], False]
            shard, value, node = shard[shared], value[shared], node[shared]
            if not len(shard):
                continue
            root = local_roots(len(node), BKForest(shard, value.view(np.uint64)).pairs(radius))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"])

    return (
        dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(search, "a long, b long")
    )


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays (shard, fingerprint, node) of sorted batches, regrouped so that no shard is cut."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "fingerprint", "node"))
        cut = int(np.searchsorted(now[0], now[0][-1]))
        if held and (cut or held[-1][0][-1] != now[0][0]):
            head = [*held, tuple(x[:cut] for x in now)]
            yield tuple(np.concatenate(x) for x in zip(*head))
            held = []
        elif cut:
            yield tuple(x[:cut] for x in now)
        held.append(tuple(x[cut:] for x in now))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_duplicates(docs: DataFrame, radius: int = 2, width: int = 3) -> DataFrame:
    """One row per document: doc_id, its fingerprint and component_id.

    Fingerprints link at ``radius`` or fewer differing bits, equal ones
    included; ``component_id`` is the smallest doc_id reachable over links, the
    document itself included. Null and empty texts have fingerprint zero and
    link like any other. A document without an id takes part in no link and
    has no component. Repeated rows give repeated result rows. Other columns
    are ignored.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), width).select("doc_id", "fingerprint"), "simhash")
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, radius: int = 2, width: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, radius, width).where("doc_id = component_id").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null"))
