"""Weight changes and audience turnover on small cases worked by hand."""

from __future__ import annotations

from panelview.plans.audience import channel_audience_turnover, minute_audience
from panelview.plans.panel import panel_weight_drift


def test_change_of_exactly_the_tolerance_is_no_jump(spark):
    rows = [("20220101", "3000"), ("20220102", "3,7"), ("20220103", "3600"), ("20220104", "4320.001"), ("20220105", "0"),
            ("20220106", "1")]
    panel = spark.createDataFrame([("000001", "01", d, w) for d, w in rows], "PANEL string, PRG string, DATA string, FAT_EXP string")
    got = {r.DATA: (r.PREV_DATA, r.CHANGE, r.JUMP) for r in panel_weight_drift(panel).collect()}
    assert got["20220101"] == (None, None, False)
    assert got["20220103"] == ("20220101", 0.2, False)
    assert got["20220104"][2] and got["20220105"] == ("20220104", -1.0, True)
    assert got["20220106"] == ("20220105", None, True)
    assert len(got) == 5


def test_turnover_counts_only_people_in_the_panel_both_months(spark):
    panel = spark.createDataFrame(
        [("a", "1", "20211201"), ("a", "1", "20220101"), ("b", "1", "20211201"), ("b", "1", "20220101"), ("c", "1", "20220101")],
        "PANEL string, PRG string, DATA string",
    )
    viewing = spark.createDataFrame(
        [("a1", "One", "20211231", 5), ("a1", "One", "20220102", 5), ("b1", "Two", "20211205", 5), ("b1", "One", "20220105", 5),
         ("c1", "One", "20220105", 5), ("b1", "Three", "20220105", 0)],
        "PANEL_PRG string, CANALE string, DATA string, DURATA_LIVE int",
    )
    got = {tuple(r) for r in channel_audience_turnover(panel, viewing).collect()}
    assert got == {(2022, 1, "One", 1, 1, 0), (2022, 1, "Two", 0, 0, 1)}


def test_minutes_across_midnight_and_between_viewings(spark):
    viewing = spark.sql("""
        SELECT 'One' AS CANALE, w AS FAT_EXP, d AS DURATA_LIVE, s AS INI_STM_ts, e AS END_STM_ts FROM VALUES
            (0.1D, 2, TIMESTAMP_NTZ'2022-01-01 23:59:00', TIMESTAMP_NTZ'2022-01-02 00:01:00'),
            (0.2D, 1, TIMESTAMP_NTZ'2022-01-02 00:00:00', TIMESTAMP_NTZ'2022-01-02 00:01:00'),
            (5.0D, 1, TIMESTAMP_NTZ'2022-01-02 00:03:00', TIMESTAMP_NTZ'2022-01-02 00:04:00') AS t(w, d, s, e)
    """)
    got = {(f"{r.MINUTE:%d %H:%M}", r.AUDIENCE, r.VIEWINGS) for r in minute_audience(viewing).collect()}
    assert got == {("01 23:59", 0.1, 1), ("02 00:00", 0.3, 2), ("02 00:03", 5.0, 1)}
    # One shuffle of viewings; their starts and ends are never shuffled.
    plan = minute_audience(viewing)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
