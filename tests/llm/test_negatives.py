"""Hard negatives against a full sort of all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelview.llm import negatives
from panelview.llm.negatives import ShardIndex, mine_hard_negatives


def sorted_scores(rows, every):
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows], np.int64)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(near[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


def made_up(n: int, d: int, labels: int, seed: int):
    """Clustered small integers, so that scores tie often and some are negative."""
    random = np.random.default_rng(seed)
    centres = random.integers(-6, 7, (labels + 2, d))
    vectors = centres[random.integers(0, labels + 2, n)] + random.integers(-2, 3, (n, d))
    return [(i, int(random.integers(0, labels)), v.astype(float).tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("n,d,labels", [(700, 20, 3), (300, 3, 2), (40, 9, 15)])
def test_mined_negatives_match_a_full_sort(spark, monkeypatch, n, d, labels):
    # Small parts, so that anchors and vectors meet in many of them.
    monkeypatch.setattr(negatives, "SHARD_VALUES", 2000)
    monkeypatch.setattr(negatives, "BLOCK_VALUES", 300)
    rows = made_up(n, d, labels, n)
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(map(int, r)) for r in found.collect()) == sorted_scores(rows, 10)


def test_index_finds_every_pair_above_its_threshold():
    random = np.random.default_rng(5)
    rows = random.normal(size=(500, 30)) * np.linspace(3, 0.1, 30)
    anchors = rows[:40]
    for least in (np.full(40, 25.0), random.uniform(-5, 30, 40), np.full(40, -1e9)):
        anchor, row, score = ShardIndex(rows).search(anchors, least)
        exact = anchors @ rows.T
        assert set(zip(anchor, row)) == set(zip(*np.nonzero(exact >= least[:, None])))
        assert np.allclose(score, exact[anchor, row])


def test_odd_rows(spark):
    # Made-up rows: nulls, infinities, other lengths, repeated ids and a column with a name used inside.
    good = [(0, 1, [2.0, 2.0]), (1, 1, [2.0, 1.0]), (2, 2, [1.0, 2.0]), (2, 2, [1.0, 2.0]), (3, 2, [0.0, 0.0])]
    odd = [(4, None, [9.0, 9.0]), (5, 2, None), (6, 2, [None, 2.0]), (7, 2, [float("inf"), 1.0]), (8, 2, [float("nan"), 1.0]),
           (9, 2, [2.0, 2.0, 2.0]), (10, 2, []), (None, 2, [2.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in good + odd], "vec_id long, label int, embedding array<double>, score int")
    found = mine_hard_negatives(vectors, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 6.0, 6.0)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None)).count() == 0
