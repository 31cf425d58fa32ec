"""Hard negatives: vectors of another label that score nearly as high as an anchor's best ones of its own.

Vectors score by inner product. Blocks of anchors meet shards of all vectors.
A shard has an inverted index: per group of dimensions, the vectors whose
values from there on could still reach the threshold; what the norms rule out
is left out. Scores add up list by list, and pairs that the remaining norms
cannot lift over the threshold are given up. The threshold of an anchor falls
until its windows of scores are full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelview.llm.storage import stored

SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 17
STRIP = 256
DIMENSIONS = 8
FEW = 0.05
# Shares of the way from the lowest to the highest score that an anchor asks for.
THRESHOLDS = (0.95, 0.9, 0.8, 0.65, 0.0)


class ShardIndex:
    """Inverted lists over groups of ``DIMENSIONS`` dimensions, those with the most weight first."""

    def __init__(self, rows: np.ndarray):
        self.dimensions = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = rows[:, self.dimensions]
        self.rest = self.remaining(self.rows)

    @staticmethod
    def remaining(vectors: np.ndarray) -> np.ndarray:
        """Norm of what is left of each vector from each group of dimensions on, rounded up, and 0 at the end."""
        squares = np.add.reduceat(np.square(vectors), np.arange(0, vectors.shape[1], DIMENSIONS), axis=1)
        norms = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-12)
        return np.hstack([norms, np.zeros((len(vectors), 1))])

    def search(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every pair that scores at least the anchor's ``least``."""
        anchors = anchors[:, self.dimensions]
        rest = self.remaining(anchors)
        groups = rest.shape[1] - 1
        # A row is in the lists of its first groups only: without those, no anchor reaches its threshold.
        listed = (self.rest[:, :-1] * rest[:, :-1].max(axis=0) >= least.min()).sum(axis=1)
        order = np.argsort(-listed, kind="stable")
        order = order[: np.count_nonzero(listed)]
        listed, rows, left = listed[order], self.rows[order], self.rest[order]
        scores, alive = np.zeros((len(order), len(anchors))), np.ones((len(order), len(anchors)), bool)
        summed = np.zeros(len(order), int)
        for group in range(groups):
            n = np.count_nonzero(listed > group)
            if not n or np.count_nonzero(alive) < FEW * alive.size:
                break
            columns = slice(group * DIMENSIONS, (group + 1) * DIMENSIONS)
            scores[:n] += rows[:n, columns] @ anchors[:, columns].T
            summed[:n] += 1
            alive = scores + left[np.arange(len(order)), summed][:, None] * rest[:, summed].T >= least
        row, anchor = np.nonzero(alive)
        score, summed = scores[row, anchor], summed[row]
        for group in range(groups):
            due = summed == group
            if due.any():
                columns = slice(group * DIMENSIONS, (group + 1) * DIMENSIONS)
                score[due] += np.einsum("ij,ij->i", rows[row[due], columns], anchors[anchor[due], columns])
                summed[due] += 1
                kept = score + left[row, summed] * rest[anchor, summed] >= least[anchor]
                row, anchor, score, summed = row[kept], anchor[kept], score[kept], summed[kept]
        return anchor, order[row], score


def fill_windows(anchors: pd.DataFrame, rows: pd.DataFrame, same: bool, most: int) -> Iterator[pd.DataFrame]:
    """The first ``most`` rows of every window of every anchor, best score first, then smallest vec_id.

    A window takes scores from ``low`` to ``high``; ``same`` tells whether rows of the
    anchor's own label count or all others. An anchor is never its own partner.
    """
    rows = rows.sort_values("vec_id", ignore_index=True)
    vectors, ids, labels = np.stack(rows.embedding.to_numpy()), rows.vec_id.to_numpy(), rows.label.to_numpy()
    index = ShardIndex(vectors)
    longest = index.rest[:, 0].max()
    for start in range(0, len(anchors), STRIP):
        strip = anchors.iloc[start : start + STRIP].reset_index(drop=True)
        points, own, label = np.stack(strip.embedding.to_numpy()), strip.vec_id.to_numpy(), strip.label.to_numpy()
        windows = strip.low.map(len).to_numpy()
        slots = np.arange(windows.max(initial=0)) < windows[:, None]
        low, high = np.full(slots.shape, np.inf), np.full(slots.shape, -np.inf)
        low[slots], high[slots] = np.concatenate(strip.low.to_numpy()), np.concatenate(strip.high.to_numpy())
        reach = np.linalg.norm(points, axis=1) * longest * (1 + 1e-9)
        top = np.minimum(high.max(axis=1, initial=-np.inf), reach)
        bottom = np.maximum(low.min(axis=1, initial=np.inf), -reach)
        waiting = np.flatnonzero(top >= bottom)
        for share in THRESHOLDS:
            if not len(waiting):
                break
            least = bottom[waiting] + share * (top - bottom)[waiting]
            anchor, row, score = index.search(points[waiting], least)
            fits = ((labels[row] == label[waiting[anchor]]) == same) & (ids[row] != own[waiting[anchor]])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            order = np.lexsort((row, -score, anchor))
            anchor, row, score = waiting[anchor[order]], row[order], score[order]
            full, found = np.ones(len(waiting), bool), []
            for slot in range(slots.shape[1]):
                inside = (score >= low[anchor, slot]) & (score <= high[anchor, slot])
                of, partner, value = anchor[inside], row[inside], score[inside]
                place = np.arange(len(of)) - np.searchsorted(of, of)
                full &= (np.bincount(of, minlength=len(strip))[waiting] >= most) | (least <= low[waiting, slot])
                first = place < most
                found.append((of[first], np.full(first.sum(), slot), partner[first], value[first]))
            full |= share == THRESHOLDS[-1]
            of, slot, partner, value = map(np.concatenate, zip(*found))
            done = np.isin(of, waiting[full])
            yield pd.DataFrame(
                {"anchor_id": own[of], "slot": slot, "partner_id": ids[partner], "score": value}
            )[done]
            waiting = waiting[~full]


def best_partners(anchors: DataFrame, rows: DataFrame, same: bool, most: int) -> DataFrame:
    """(anchor_id, slot, partner_id, score, rank): the first ``most`` rows of ``rows`` in each window of each anchor.

    ``anchors`` have arrays ``low`` and ``high`` with the bounds of their windows, which ``slot`` counts from 0.
    """
    size = F.size("embedding").alias("d")

    def parts(table: DataFrame, values: int) -> Column:
        """Number of parts for each length of vectors, so that a part holds about ``values`` components."""
        found = {r["d"]: r["n"] for r in table.groupBy(size).agg(F.count("*").alias("n")).collect()}
        counts = [F.lit(x) for d, n in found.items() for x in (d, math.ceil(n * max(d, 1) / values))]
        return F.coalesce(F.create_map(*counts)[F.size("embedding")], F.lit(1)) if counts else F.lit(1)

    shards, blocks = parts(rows, SHARD_VALUES), parts(anchors, BLOCK_VALUES)

    def dealt(table: DataFrame, own: str, count: Column, other: str, others: Column) -> DataFrame:
        # New names for the columns, since both sides come from one table.
        columns = [F.col(c).alias(c) for c in table.columns]
        return table.select(*columns, size, F.pmod(F.xxhash64("vec_id"), count).cast("int").alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0), others - 1))
        )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(fill_windows(left, right, same, most)) if len(left) and len(right) else []
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "slot": [], "partner_id": [], "score": []})

    keys = ["d", "shard", "block"]
    near = (
        dealt(anchors, "block", blocks, "shard", shards)
        .groupBy(*keys)
        .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy(*keys))
        .applyInPandas(search, "anchor_id long, slot int, partner_id long, score double")
    )
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "partner_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on its rows.
    An anchor's positives are the ``positives`` best-scoring vectors of its label. For each of
    them come the first ``negatives`` vectors of other labels that score at most as high as
    the positive and at least ``least_percent`` of it. Equal scores are ordered by vec_id.
    Scores are exact for integer components. Rows with a null vec_id, label or vector, or a
    null or non-finite component, take no part; of several rows with one vec_id the one
    with the smallest label, then vector, counts. Vectors of different lengths never
    meet. An anchor without positives or without negatives in reach gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.withColumn("anchor", F.coalesce(anchors, F.lit(False)))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.struct(F.col("label"), F.col("embedding").cast("array<double>").alias("embedding"), "anchor").alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*"),
        "labelled-vectors",
    )
    points, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    everything = points.withColumns(
        {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    )
    best = stored(best_partners(everything, others, True, positives), "positives")
    windows = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "partner_id", "score"))).alias("positives"))
    windowed = points.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id",
        "label",
        "embedding",
        F.transform("positives", lambda p: p["score"] * least_percent / 100).alias("low"),
        F.transform("positives", lambda p: p["score"]).alias("high"),
    )
    hard = best_partners(windowed, others, False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("partner_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
