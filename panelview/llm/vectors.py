"""Near-duplicate vectors by cosine, from int8 tile products with proven error bounds.

Each unit vector x is stored as a scaled int8 vector q plus a remainder e. For
two vectors x.y = q.q' + q.e' + e.y, so the product of the int8 parts misses
the cosine by at most |q||e'| + |e|. Only pairs whose product comes within
that bound of the threshold are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.llm.components import connected_components, local_roots
from panelview.llm.storage import stored

TILE = 8192
STRIP = 512
# Rounding of float32 sums of int8 products, which are exact below 2**24, and of the bounds themselves.
SLACK = 1e-6
EXACT_DIMENSIONS = (1 << 24) // (127 * 127)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scales, lengths of the scaled codes and lengths of what they miss, for rows of ``unit``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    near = codes * scale[:, None]
    return codes, scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool):
    """Blocks (i, j) of rows of two tiles with a cosine of at least ``threshold``; i < j where both are the ``same``."""
    unit = [x / np.linalg.norm(x, axis=1)[:, None] for x in (left, right)]
    (a, sa, la, ea), (b, sb, lb, eb) = map(quantised, unit)
    spans = [slice(i, i + EXACT_DIMENSIONS) for i in range(0, left.shape[1], EXACT_DIMENSIONS)]
    columns = [b[:, s].astype(np.float32).T for s in spans]
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        product = sum(a[rows, s].astype(np.float32) @ c for s, c in zip(spans, columns))
        product *= sa[rows, None].astype(np.float32)
        product *= sb.astype(np.float32)
        # The largest error of a row against any column: first a cheap cut, then each pair's own bound.
        reach = threshold - SLACK - la[rows] * eb.max() - ea[rows]
        i, j = np.nonzero(product >= reach[:, None].astype(np.float32) - np.float32(SLACK))
        own = product[i, j] >= threshold - 2 * SLACK - la[i + start] * eb[j] - ea[i + start]
        i, j = i[own] + start, j[own]
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 17):
            p, q = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
            hit = np.einsum("ij,ij->i", unit[0][p], unit[1][q]) >= threshold
            if hit.any():
                yield p[hit], q[hit]


def vector_links(classes: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """Per class and pair of tiles where it has links: node, linked vectors there, smallest node reached there.

    ``classes`` (node, n, embedding) holds each distinct vector once with its
    number of copies. Vectors are dealt into tiles by hash, and each pair of
    tiles is one bounded group, so every pair of vectors meets exactly once.
    Vectors of different lengths never meet.
    """
    sizes = {r["d"]: r["c"] for r in classes.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("c")).collect()}
    tiles = F.create_map(*[F.lit(x) for d, c in sizes.items() for x in (d, math.ceil(c / tile))]) if sizes else F.lit(None)
    dealt = (
        classes.withColumn("d", F.size("embedding"))
        .withColumn("tiles", F.coalesce(tiles[F.col("d")], F.lit(1)) if sizes else F.lit(1))
        .withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        vectors = np.stack(part.embedding.to_numpy()).astype(np.float64)
        node, copies = part.node.to_numpy(), part.n.to_numpy()
        left = np.flatnonzero((part.own == part["first"]).to_numpy())
        right = np.flatnonzero((part.own == part.second).to_numpy())
        links = np.zeros(len(part), np.int64)

        def pairs():
            if len(left) and len(right):
                for i, j in close_pairs(vectors[left], vectors[right], threshold, part["first"][0] == part.second[0]):
                    i, j = left[i], right[j]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    yield i, j

        root = local_roots(len(part), pairs())
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})

    return dealt.groupBy("d", "first", "second").applyInPandas(search, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link at a cosine of at least ``threshold`` in double precision;
    equal vectors link too. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable, itself
    included, and ``kept`` marks that vector. Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing, as do rows
    without an id. Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(whole & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    classes = stored(
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("n")),
        "vector-classes",
    )
    links = stored(vector_links(classes, threshold), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    near = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.join(near, "node", "left")
        .join(groups, "node", "left")
        .select(
            "embedding",
            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
