"""Connected components of a link table, with every round spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node reachable. Rows with a null end and
    links of a node to itself are ignored; repeated links count once.

    Alternates "large star" (each node hands its larger neighbours to its
    smallest one) and "small star" (the same for smaller neighbours) until
    every component is a star. A round moves one row per link at most, and the
    joins put the many rows of a busy node beside one row of minima, so
    adaptive execution can split them.
    """
    shared_folder(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u > v")
        .distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(lowest, "u")
            .where("v > m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest)
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def local_roots(n: int, blocks):
    """Smallest reachable index of each of ``n`` items, joining pair blocks (left, right) one by one."""
    import numpy as np

    root = np.arange(n)
    for left, right in blocks:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    return root
