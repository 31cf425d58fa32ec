"""The flow rank and the forecast on small cases solved by hand."""

from __future__ import annotations

import pytest

from panelview.plans.flows import channel_flow_rank
from panelview.plans.modeling import channel_audience_forecast


def test_rank_of_a_flow_with_an_end_point(spark):
    # A and B send everything to C, which sends nothing: C = u + 2 * 0.85 u, so the shares are 1 : 1 : 2.7.
    flow = spark.createDataFrame([("A", "C", 4), ("B", "C", 1)], "FROM_CANALE string, TO_CANALE string, SWITCHES long")
    got = {r.CANALE: r.SCORE for r in channel_flow_rank(flow).collect()}
    assert got == pytest.approx({"A": 1 / 4.7, "B": 1 / 4.7, "C": 2.7 / 4.7})


def test_forecast_uses_all_weeks_and_fades_old_ones(spark):
    # Mondays of three weeks; with a half-life of one week the weights are 1, 1/2 and 1/4.
    days = [("20220103", "A", 70.0), ("20220110", "A", 0.0), ("20220117", "A", 35.0)]
    daily = spark.createDataFrame(days, "DATA string, CANALE string, WEIGHTED_MINUTES double")
    got = {r.DATA: r.FORECAST_WEIGHTED_MINUTES for r in channel_audience_forecast(daily, half_life=1.0).collect()}
    assert len(got) == 7 and got["20220124"] == pytest.approx((35 + 70 / 4) / 1.75) and got["20220123"] == 0
