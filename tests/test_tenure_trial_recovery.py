"""Tenure curves, the meter trial and recovered viewing against SQL and hand-worked rows."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, tables_dir
from panelview import jobs
from panelview.plans import panel as panel_plans
from panelview.plans import recovery, trial


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.panel_tenure_survival, panel_plans.PANEL_TENURE_SURVIVAL_SQL),
    (jobs.meter_trial_comparison, trial.METER_TRIAL_COMPARISON_SQL),
    (jobs.recover_lost_viewing, recovery.RECOVER_LOST_VIEWING_SQL),
], ids=["tenure", "trial", "recovery"])
def test_rows_match_sql(spark, tables, job, sql):
    d = tables_dir(tables)
    assert assert_same_rows(job(spark, d), sql, d) > 0


def test_staying_falls_only_with_those_who_left(spark):
    # Made-up members: from day 10 on, one leaves after 5 days and one after 20, one is still there; day 1 starts the panel.
    days = [("a", 10, 14), ("b", 10, 29), ("c", 50, 59), ("old", 1, 59)]
    rows = [(f"2022{1 + (d - 1) // 31:02d}{1 + (d - 1) % 31:02d}", p, "01", "I") for p, *ends in days for d in ends]
    panel = spark.createDataFrame([*rows, rows[0], ("20220101", None, "01", "I"), ("20220301", "g", "11", "G")],
                                  "DATA string, PANEL string, PRG string, TIPO string")
    got = sorted(map(tuple, panel_plans.panel_tenure_survival(panel).collect()))
    assert got == [(False, 5, 3, 1, 0, pytest.approx(2 / 3)), (False, 10, 2, 0, 1, pytest.approx(2 / 3)),
                   (False, 20, 1, 1, 0, 0.0), (True, 59, 1, 0, 1, 1.0)]


def test_minutes_of_two_feeds_by_hand(spark):
    schema = "DATA string, PANEL string, PRG string, EMITTENTE string, ORAI_LIVE string, DURATA_LIVE string"
    regular = spark.createDataFrame([("20220701", "1", "01", "A", "2000", "10"), ("20220701", "1", "01", "A", "2005", "10"),
                                     ("20220701", "1", "01", None, "2100", "10"), ("20220701", "1", "01", "A", "2200", "x")], schema)
    tried = spark.createDataFrame([("20220701", "1", "01", "B", "2010", "20"), ("20220701", "1", "01", "A", "2012", "1"),
                                   ("20220701", "2", "01", "A", "2000", "3")], schema)
    got = {(r.REGULAR_CODE, r.TRIAL_CODE): r.MINUTES for r in trial.meter_trial_comparison(regular, tried).collect()}
    assert got == {("A", None): 10, ("A", "B"): 5, ("A", "A"): 1, (None, "B"): 15, (None, "A"): 3}


def test_rows_stand_in_only_for_missing_days(spark):
    panel = spark.createDataFrame([("20220227", "1", "01"), ("20220302", "1", "01"), ("20220302", "1", "01"), ("20220303", None, "01")],
                                  "DATA string, PANEL string, PRG string")
    got = sorted((r.DATA, r.PANEL_DATA) for r in recovery.stand_in_panel(panel, 3).collect())
    assert got == [("20220228", "20220227"), ("20220301", "20220227")] + [(f"2022030{d}", "20220302") for d in (3, 3, 4, 4, 5, 5)]
