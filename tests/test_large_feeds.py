"""Plans that must hold when the feeds grow: what is shuffled, gathered or computed again."""

from __future__ import annotations

from oracle import tables_dir
from panelview import jobs


def test_panel_is_never_gathered_to_be_broadcast(spark):
    for job in (jobs.enrich_viewing, jobs.cumulative_reach, jobs.join_panel_statements):
        plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and "PRG#" in line.split("], [")[0]]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_cube_copies_sums_not_persons(spark):
    plan = jobs.audience_cube(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line or "Generate" in line]
    assert copied and not any("PANEL_PRG" in line for line in copied)


def test_forecast_reads_the_feeds_once(spark):
    plan = jobs.channel_audience_forecast(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan
