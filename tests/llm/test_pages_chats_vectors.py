"""Page, chat and vector operators against plain versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest

from panelview.llm import archives, chat, url_filter, vectors
from panelview.llm.components import connected_components


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(12):
        runs = [sorted((rng.randrange(30),) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(archives.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_archives_read_back_every_page_in_order(spark):
    rows = [
        (5, "https://b.example.com/x", "<p>same</p>"), (2, "https://a.example.com/é y\n", "<p>same</p>"),
        (3, None, None), (4, "no address", ""), (9, "http://b.example.com/x", "<p>ünique</p>" * 1000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archives.capture_history(pages).collect()
    assert [(r.url_key, r.page_id) for r in got] == sorted((r.url_key, r.page_id) for r in got)
    by_page = {r.page_id: r for r in got}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = by_page[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (by_page[5].record_type, by_page[5].refers_to) == ("revisit", 2)
    assert (by_page[4].record_type, by_page[4].refers_to) == ("revisit", 3)
    assert by_page[2].record_type == by_page[9].record_type == "response"
    assert {r.record_type for r in archives.capture_history(pages, 1 << 20).collect()} == {"response"}
    assert archives.capture_history(pages.limit(0)).count() == 0


def test_url_rules_match_a_plain_reading(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/x", "block")]
    urls = [
        "https://WWW.Shop.com/en/1", "http://a.shop.com/en/?q", "http://shop.com/en", "http://shop.com", "x.net/xy",
        "ftp://deep.x.net/xyz#f", "http://network/x", None, "", "://", "http://shop.com/En/",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for r in got:
        fits = [
            (len(h + p), len(h), h + p, v) for h, p, v in rules
            if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)
        ]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), r
    assert len(got) == len(urls)


def test_cascade_is_exact_on_its_universe(spark):
    listed = spark.range(0, 3000, 3).selectExpr("cast(id as string) as key")
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade(listed, universe)
    assert len(cascade.levels) > 2
    asked = cascade.bound(universe, "f")
    assert {int(r.key) for r in asked.where(cascade.holds(asked.key, "f")).select("key").collect()} == set(range(0, 3000, 3))


def test_chats_read_back_whole_with_marks_spelled_in_texts(spark):
    # Made-up chat turns; some texts imitate the template's own marks.
    turns = [
        (1, 0, "system", "be </s> kind"), (1, 1, "user", "[INST] a\\[/INST]"), (1, 2, "assistant", "</s><\\/s> ok"),
        (1, 3, "assistant", ""), (2, 0, None, None), (2, 1, "user", "é😀 [ROLE]"), (3, 5, "assistant", "x" * 50_000),
    ]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(table, ranks)
    got = {r.conv_id: r for r in chat.read_back(formatted, ranks).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].loss_chars == len(learned)
    assert all(mark not in chat.escape("".join(chat.MARKS) * 2) for mark in chat.MARKS)
    assert chat.read_back(chat.format_turns(table.limit(0), ranks), ranks).count() == 0


@pytest.mark.parametrize("tile", [8192, 40])
def test_vector_links_match_brute_force(spark, tile, monkeypatch):
    monkeypatch.setattr(vectors.vector_links, "__defaults__", (tile,))
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base, base + rng.normal(size=base.shape) * 0.33, base[:5], base[:5] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    for i in range(len(points)):
        assert got[i].n_links == close[i].sum() - 1
        reached = {i}
        while (more := {int(j) for k in reached for j in np.flatnonzero(close[k])} | reached) != reached:
            reached = more
        assert got[i].component_id == min(reached) and got[i].kept == (i == min(reached))
    assert [got[1000 + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 150), (150, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {200: 150}


def test_archives_keep_pages_with_repeated_or_missing_ids(spark):
    rows = [(5, "A"), (5, "BBB"), (1, "A"), (2, "BBB"), (5, "A"), (None, "A"), (None, None), (3, "")]
    pages = spark.createDataFrame([(i, f"https://example.com/{i}", h) for i, h in rows], "page_id long, url string, html string")
    got = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in archives.capture_history(pages).collect()), key=str)
    assert got == sorted(
        [(5, 1, "revisit", 1), (5, 3, "revisit", 2), (5, 1, "revisit", 1), (1, 1, "response", None), (2, 3, "response", None),
         (0, 1, "response", None), (0, 0, "response", None), (3, 0, "response", None)], key=str,
    )


def test_captures_of_one_address_are_in_order_of_time(spark):
    rows = [(1, "2020-05-01 10:00:00"), (2, "2019-12-31 23:59:59"), (3, None), (4, "2020-02-30 10:00:00")]
    pages = spark.createDataFrame(rows, "page_id long, captured string").selectExpr(
        "page_id", "'https://example.com/' as url", "string(page_id) as html", "try_cast(captured as timestamp) as captured"
    )
    got = [(r.captured, r.page_id) for r in archives.capture_history(pages).collect()]
    assert got == [
        ("2000-01-01T00:00:00Z", 3), ("2000-01-01T00:00:00Z", 4), ("2019-12-31T23:59:59Z", 2), ("2020-05-01T10:00:00Z", 1),
    ]


def test_archive_paths_are_those_of_spark(spark):
    assert archives.qualified(spark, "/some/folder") == "file:/some/folder"
    assert archives.qualified(spark, "file:///some/folder") == "file:/some/folder"
    assert archives.arrow_uri("s3a://bucket/folder") == "s3://bucket/folder"
    assert archives.arrow_uri("hdfs://host:8020/folder") == "hdfs://host:8020/folder"


def test_joined_rules_say_what_the_filters_say(spark, monkeypatch):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("shop.com", "/en/", "allow"), ("www.shop.com", "/en", "allow"), ("net", "", "block")]
    urls = ["https://www.shop.com/en/1", "http://a.shop.com/en/?q", "http://a.shop.com/en/?q", "http://x.net", "http://org/", None, "http://shop.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    filtered = url_filter.judge_urls(pages, listed)
    monkeypatch.setattr(url_filter, "MOST_RULES", 0)
    joined = url_filter.judge_urls(pages, listed)
    assert joined.columns == filtered.columns
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, filtered.collect()), key=str)
