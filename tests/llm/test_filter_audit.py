"""Filter interactions against filters applied one after another to rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from oracle import tables_dir

from panelview.llm.filter_audit import audit_filters


def applied(docs, labels):
    """Every order of the filters, applied row by row."""
    good = {r.doc_id for r in labels if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels if r.toxic == 1 and r.doc_id is not None}
    first = {}
    for r in docs:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    parts = defaultdict(list)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": re.search("[#$%&*|]", text),
                "E": r.doc_id is not None and first[text] < r.doc_id,
            }.items()
            if failed
        )
        parts[r.lang or ""].append((fails, r.doc_id in good, r.doc_id in toxic))
    rows = {}
    for part, items in parts.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = items
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in i[0]]
                left = [i for i in left if name not in i[0]]
                removals[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in i[0] for i in items) - len(gone), sum(i[0] == name for i in items),
                    sum(i[1] for i in gone), sum(i[2] for i in gone),
                ]
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(removals[order[step - 1]])
    return rows


def same(found, docs, labels):
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found.collect()}
    want = applied(docs.collect(), labels.collect())
    assert got == want
    return len(got)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_order_matches_filters_applied_in_turn(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables_dir(tables)}/{t}.parquet") for t in ("documents", "labels"))
    assert same(audit_filters(docs, labels), docs, labels) >= 600


def test_odd_rows(spark):
    # Made-up rows: repeated ids, no id, no language, no text, other columns with the names used inside.
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long, "en", 1), (1, long, "en", 2), (2, long, "de", 3), (None, long, "en", 4), (3, None, None, 5), (4, "", "", 6), (5, "A # B", "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert same(audit_filters(docs, labels), docs, labels) == 3 * 600
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).where("good_lost > 0 or toxic_lost > 0").count() == 0
