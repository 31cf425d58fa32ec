"""Revisions and slot plans on small viewings made up for the tests, and against a plain greedy choice."""

from __future__ import annotations

from collections import defaultdict

from oracle import tables_dir
from panelview import jobs
from panelview.plans import audience


def test_revisions_close_at_midnight_utc(spark):
    rows = spark.sql("""
        SELECT '20220327' AS DATA, CANALE, timestamp(P) AS PANEL_LANDED, timestamp(S) AS STATEMENT_LANDED, M AS ASCOLTO_SPIEGATO
        FROM VALUES
            ('One', '2022-03-28 05:00:00Z', '2022-03-28 23:59:59.999999Z', 10D),
            ('One', '2022-03-29 00:00:00Z', '2022-03-28 05:00:00Z', 5D),
            ('One', '2022-03-28 05:00:00Z', '2022-04-04 00:00:00Z', 1D),
            ('One', '2022-03-28 05:00:00Z', '2022-03-28 05:00:00Z', null),
            ('Late', '2022-03-28 05:00:00Z', '2022-05-01 05:00:00Z', 2D),
            (null, '2022-03-28 05:00:00Z', '2022-03-28 05:00:00Z', 7D)
        AS v(CANALE, P, S, M)
    """)
    got = {r.CANALE: tuple(r)[2:] for r in audience.audience_revisions(rows).collect()}
    assert got == {"One": (10.0, 15.0, 16.0, 1.6), "Late": (0.0, 0.0, 2.0, None)}


def test_final_figures_are_the_daily_audience(spark):
    folder = tables_dir("sf0.001")
    final = {(r.DATA, r.CANALE): r.FINAL_MINUTES for r in jobs.audience_revisions(spark, folder).collect()}
    daily = {(r.DATA, r.CANALE): r.WEIGHTED_MINUTES or 0 for r in jobs.channel_daily_audience(spark, folder).collect()
             if r.CANALE is not None}
    assert final.keys() == daily.keys()
    assert all(abs(final[k] - m) < 1e-6 for k, m in daily.items())


def test_slots_match_a_plain_greedy_choice(spark):
    folder = tables_dir("sf0.001")
    viewers = defaultdict(lambda: defaultdict(set))
    for r in jobs.enrich_viewing(spark, folder).collect():
        if r.PANEL_PRG and r.CANALE is not None and r.INI_STM_ts and r.DURATA_LIVE and r.DURATA_LIVE > 0:
            first = r.INI_STM_ts.hour * 60 + r.INI_STM_ts.minute
            for hour in range(first // 60, (first + r.DURATA_LIVE - 1) // 60 + 1):
                viewers[int(r.DATA[:4]), int(r.DATA[4:6])][r.CANALE, hour % 24].add(r.PANEL_PRG)
    want = set()
    for month, slots in viewers.items():
        reached = set()
        for pick in range(1, 11):
            slot = min(slots, key=lambda s: (-len(slots[s] - reached), s))
            if not (new := slots[slot] - reached):
                break
            reached |= new
            want.add((*month, pick, *slot, len(new), len(reached)))
    assert {tuple(r) for r in jobs.campaign_slot_plan(spark, folder).collect()} == want
