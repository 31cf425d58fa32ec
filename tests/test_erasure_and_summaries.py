"""Erasure from the stored table and stored reach summaries, also after a stop."""

from __future__ import annotations

import pytest
from oracle import duck, tables_dir
from panelview import jobs
from panelview.plans import summaries
from panelview.plans.enrichment import ENRICHED_COLUMNS, ENRICHED_WITH_SQL

# Few households leave the small tables, so they are kept for a shorter time than usual.
MONTHS_KEPT, LAST_DAY = 6, "20220630"
LEFT_SQL = f"""WITH {ENRICHED_WITH_SQL}
SELECT {', '.join(ENRICHED_COLUMNS)} FROM E WHERE PANEL IN (SELECT PANEL FROM P GROUP BY PANEL HAVING max(DATA) >= '{LAST_DAY}')"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_quarterly_reach_is_near_the_exact_numbers(spark, tmp_path, tables):
    d = tables_dir(tables)
    exact = {r[:3]: r[3:] for r in duck(d).sql(summaries.EXACT_QUARTERLY_REACH_SQL).fetchall()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.stored_reach_summaries(spark, d, str(tmp_path)).collect()}
    assert set(got) == set(exact) and len(got) > 0
    for key, (reach, returning, either) in exact.items():
        assert got[key] == (pytest.approx(reach, rel=0.05), pytest.approx(returning, abs=0.05 * either))


def test_added_days_and_late_viewing_leave_other_summaries_alone(spark, tmp_path):
    def viewing(day, people, channel="One"):
        return spark.range(*people).selectExpr(f"'{day}' DATA", f"'{channel}' CANALE", "cast(id as string) PANEL_PRG", "5 DURATA_LIVE")

    table = str(tmp_path)
    first = viewing("20220331", (0, 60_000))
    summaries.store_new_days(spark, table, first)
    (before,) = summaries.read_summaries(spark, table).collect()
    assert len(before.SUMMARY) < 8 * 2**summaries.LOG_SIZE * 2
    summaries.store_new_days(spark, table, first.unionAll(viewing("20220401", (30_000, 90_000))))
    summaries.store_new_days(spark, table, first)
    assert summaries.read_summaries(spark, table).count() == 2 and before in summaries.read_summaries(spark, table).collect()
    summaries.store_summaries(spark, table, viewing("20220401", (80_000, 130_000)))
    got = {r.QUARTER: r for r in summaries.quarterly_reach(summaries.read_summaries(spark, table)).collect()}
    assert (got[1].REACH, got[2].REACH) == (pytest.approx(60_000, rel=0.05), pytest.approx(100_000, rel=0.05))
    assert got[1].RETURNING == 0 and got[2].RETURNING == pytest.approx(30_000, abs=0.05 * 130_000)
