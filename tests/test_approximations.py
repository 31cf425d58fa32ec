"""Approximate answers stay within their stated errors, and segments separate different channel mixes."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from oracle import duck, tables_dir
from panelview import jobs
from panelview.plans import modeling
from panelview.plans.audience import PERSON_DAILY_VIEWING_ONLY_SQL, on_enriched_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_monthly_reach_is_within_five_percent(spark, tables):
    d = tables_dir(tables)
    exact = {r[:3]: r[3] for r in duck(d).sql(on_enriched_sql(
        "SELECT YEAR, MONTH, CANALE, count(DISTINCT PANEL_PRG) FROM EM WHERE CANALE IS NOT NULL AND DURATA_LIVE > 0 GROUP BY ALL")).fetchall()}
    got = {tuple(r[:3]): r[3] for r in jobs.approx_channel_monthly_reach(spark, d).collect()}
    assert set(got) == set(exact) and len(got) > 0
    assert all(got[k] == pytest.approx(n, rel=0.05) for k, n in exact.items())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_quantiles_have_nearly_the_right_rank(spark, tables):
    d = tables_dir(tables)
    minutes = defaultdict(list)
    for day, n in duck(d).sql(f"SELECT DATA, MINUTES FROM ({PERSON_DAILY_VIEWING_ONLY_SQL}) WHERE MINUTES > 0").fetchall():
        minutes[day].append(n)
    got = {r.DATA: r for r in jobs.approx_viewing_time_quantiles(spark, d).collect()}
    assert set(got) == set(minutes) and len(got) > 0
    for day, values in minutes.items():
        n = len(values)
        assert got[day].VIEWERS == n
        for share, value in ((0.5, got[day].P50), (0.9, got[day].P90)):
            low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
            assert low <= high and low - 0.01 * n <= math.ceil(share * n) <= high + 0.01 * n


def test_segments_separate_channel_mixes(spark):
    # Made-up viewers: the first ten watch mostly one pair of channels, the others another pair.
    rows = [("20220105", f"p{i}", c, 10.0 + i % 3, 10) for i in range(20) for c in (("A", "B") if i < 10 else ("C", "D"))]
    viewing = spark.createDataFrame(rows, "DATA string, PANEL_PRG string, CANALE string, ASCOLTO_SPIEGATO double, DURATA_LIVE int")
    got = {r.PANEL_PRG: r.SEGMENT for r in modeling.viewer_segments(viewing, k=2).collect()}
    assert len(got) == 20 and len({got[f"p{i}"] for i in range(10)}) == 1 and len(set(got.values())) == 2


def test_every_viewer_has_one_segment_a_month(spark):
    d = tables_dir("sf0.001")
    got = jobs.viewer_segments(spark, d).collect()
    persons = duck(d).sql(on_enriched_sql(
        "SELECT DISTINCT YEAR, MONTH, PANEL_PRG FROM EM WHERE CANALE IS NOT NULL AND DURATA_LIVE > 0")).fetchall()
    assert len({(r.YEAR, r.MONTH, r.PANEL_PRG) for r in got}) == len(got) == len(persons)
