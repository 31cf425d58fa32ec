"""What document filters remove, alone, together and in every order of application.

Each document has a mask of the filters that it fails. One pass counts the
documents of each mask; a Gray-code walk over all sets of filters then finds
how many documents survive each set, and the steps of an order are the
differences between two sets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = "\t\n\v\f\r"
FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Few words, many repeated words, many capitals, odd symbols: true where ``text`` fails.

    Words are what ASCII white space separates, told apart by case.
    """
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        n < 200,
        100 * different < 50 * n,
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Rows of ``counts`` summed over the masks that no filter of a set removes, for every set of ``filters``.

    The walk toggles one filter at a time. It keeps the number of active filters that
    each mask fails, and adds or takes away only masks whose number leaves or reaches 0.
    """
    alive = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failures, running, active = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    alive[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            running = running - counts[hit & (failures == 0)].sum(axis=0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + counts[hit & (failures == 0)].sum(axis=0)
        alive[active] = running
    return alive


def order_steps(masks: np.ndarray, counts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order of ``filters`` and step, from the documents, good and toxic ones of each mask."""
    alive = survivors(masks, counts, len(filters))
    bits = {name: 1 << i for i, name in enumerate(filters)}
    failing = {name: int(counts[(masks & bit) > 0, 0].sum()) for name, bit in bits.items()}
    alone = {name: int(counts[masks == bit, 0].sum()) for name, bit in bits.items()}
    rows = []
    for order in permutations(filters):
        active = 0
        for step, name in enumerate(order, 1):
            before, active = active, active | bits[name]
            removed, good, toxic = (alive[before] - alive[active]).tolist()
            rows.append(("".join(order), step, name, int(alive[active, 0]), removed, failing[name] - removed, alone[name], good, toxic))
    names = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    found = pd.DataFrame(rows, columns=names)
    found["shapley"] = found.groupby("filter").removed.transform("sum")
    return found


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (``lang``), order of the five filters and step, with what the step does to the documents.

    Filters: A few words, B repeated words, C capitals, D odd symbols, E a copy of the
    text of a smaller doc_id. ``shapley`` is what the step's filter removes, summed over
    all orders. ``good_lost`` and ``toxic_lost`` count removed documents labelled with
    quality 1 and toxic 1; documents without labels are neither, and with several, one
    that says so is enough. A null text is empty and a null lang is the empty string. Rows
    count one by one even if they repeat a doc_id; equal ids are no smaller than each
    other, and a null id is neither smaller nor larger. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))), F.lit(0))
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("same")
    ).join(marked, "doc_id", "left")
    # Rows of one text differ in part and labels only, so they shrink to a handful before they meet.
    kinds = (
        rows.groupBy("same", "mask", "part", "good", "toxic", "doc_id")
        .count()
        .groupBy("same", "mask", "part", "good", "toxic")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("nameless"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first"),
        )
        .withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("same")))
    )
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0)
    copies = F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - originals).alias("n"))
    cells = (
        kinds.select("part", "good", "toxic", F.inline(F.array(F.struct("mask", originals.alias("n")), copies)))
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        )
    )

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        steps = order_steps(part["mask"].to_numpy(), part[["documents", "good", "toxic"]].to_numpy(), FILTERS)
        return steps.assign(part=part["part"].iloc[0])

    return cells.groupBy("part").applyInPandas(
        audit,
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )
