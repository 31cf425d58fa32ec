"""Similar names: every pair that comparing all pairs finds, and no other."""

from __future__ import annotations

import random

import pytest
from oracle import tables_dir
from panelview import jobs
from panelview.operators.similarity import similar_texts
from panelview.plans import loaders, names
from panelview.sources.layouts import FEED_END, FEED_START
from pyspark.sql import functions as F


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("percent", [0, 15, 40])
def test_pairs_equal_those_of_a_full_comparison(spark, percent):
    rng = random.Random(percent)
    texts = {"a", "é", "\U0001f4fa tv", "x" * 60}
    for _ in range(25):
        base = "".join(rng.choices("abé ", k=rng.randrange(1, 45)))
        for _ in range(5):
            changed = list(base)
            for _ in range(rng.randrange(0, 8)):
                at = rng.randrange(len(changed) + 1)
                changed[at:at + rng.randrange(2)] = rng.choices("abé\U0001f4fa", k=rng.randrange(2))
            texts.add("".join(changed))
    rows = [(t,) for t in [*texts, "a", "", None]]
    got = {(r.SHORTER, r.LONGER): r.EDITS for r in similar_texts(spark.createDataFrame(rows, "t string"), "t", percent).collect()}
    ordered = sorted(texts - {""}, key=lambda t: (len(t), t.encode()))
    want = {(a, b): edits(a, b) for i, a in enumerate(ordered) for b in ordered[i:]}
    assert got == {pair: n for pair, n in want.items() if 100 * n <= percent * len(pair[1])}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_channels_equal_those_of_a_full_comparison(spark, tables):
    d = tables_dir(tables)
    inputs = jobs.Inputs(spark, d)
    parsed = loaders.registry_lines_in_range(inputs.feeds.registry_lines, FEED_START, FEED_END)
    rows = names.channel_entries(parsed, inputs.mapping()).collect()
    entries = spark.createDataFrame(rows, "CODE string, NAME string")
    a, b = (entries.toDF(f"CODE_{s}", f"NAME_{s}") for s in "AB")
    n = F.levenshtein("NAME_A", "NAME_B")
    want = a.join(b, F.expr("CODE_A < CODE_B")).withColumn("EDITS", n).where(
        n * 20 <= 3 * F.greatest(F.length("NAME_A"), F.length("NAME_B")))
    got = sorted(map(tuple, jobs.channel_name_matches(spark, d).collect()))
    assert got == sorted(map(tuple, want.collect())) and len(got) > 0


def test_names_are_compared_in_one_form(spark):
    parsed = spark.createDataFrame([("0001", "Rai  Uno "), ("0002", "RAI UNO"), ("0002", "rai uno"), ("0003", " "), (None, "Rai Uno")],
                                   "EMITTENTE_CODE string, CHANNEL string")
    mapping = spark.createDataFrame([("0001", "rai uno"), ("0004", None), ("0005", "rai due")], "CODE string, CANALE string")
    got = names.channel_name_matches(names.channel_entries(parsed, mapping)).collect()
    assert [tuple(r) for r in got] == [("0001", "rai uno", "0002", "rai uno", 0)]
