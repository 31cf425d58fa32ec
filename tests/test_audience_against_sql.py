"""Audience measures agree with their SQL statements on the landed test tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, tables_dir
from panelview import jobs
from panelview.plans import audience as a
from panelview.plans import panel

CASES = [
    (jobs.channel_daily_audience, a.CHANNEL_DAILY_AUDIENCE_SQL),
    (jobs.channel_daily_audience_by_device, a.CHANNEL_DAILY_AUDIENCE_BY_DEVICE_SQL),
    (jobs.channel_audience_turnover, a.CHANNEL_AUDIENCE_TURNOVER_SQL),
    (jobs.panel_weight_drift, panel.PANEL_WEIGHT_DRIFT_SQL),
    (jobs.channel_daily_share, a.CHANNEL_DAILY_SHARE_SQL),
    (jobs.channel_daily_reach, a.CHANNEL_DAILY_REACH_SQL),
    (jobs.hourly_channel_audience, a.HOURLY_CHANNEL_AUDIENCE_SQL),
    (jobs.minute_audience, a.MINUTE_AUDIENCE_SQL),
    (jobs.household_co_viewing, a.HOUSEHOLD_CO_VIEWING_SQL),
    (jobs.person_daily_viewing, a.PERSON_DAILY_VIEWING_ONLY_SQL),
    (jobs.daily_viewing_time, a.DAILY_VIEWING_TIME_SQL),
    (jobs.audience_by_demographic, a.AUDIENCE_BY_DEMOGRAPHIC_SQL),
    (jobs.audience_cube, a.AUDIENCE_CUBE_SQL),
    (jobs.regional_channel_share, a.REGIONAL_CHANNEL_SHARE_SQL),
    (jobs.household_daily_viewing, a.HOUSEHOLD_DAILY_VIEWING_SQL),
    (jobs.timeshift_share, a.TIMESHIFT_SHARE_SQL),
    (jobs.ott_daily_summary, a.OTT_DAILY_SUMMARY_SQL),
    (jobs.top_channels_daily, a.TOP_CHANNELS_DAILY_SQL),
    (jobs.channel_monthly_ranking, a.CHANNEL_MONTHLY_RANKING_SQL),
    (jobs.channel_share_change, a.CHANNEL_SHARE_CHANGE_SQL),
    (jobs.unmapped_channel_codes, a.UNMAPPED_CHANNEL_CODES_SQL),
    (jobs.channel_resolution_summary, a.CHANNEL_RESOLUTION_SUMMARY_SQL),
    (jobs.reach_frequency, a.REACH_FREQUENCY_SQL),
    (jobs.cumulative_reach, a.CUMULATIVE_REACH_SQL),
    (jobs.viewing_time_deciles, a.VIEWING_TIME_DECILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert assert_same_rows(job(spark, d), sql, d) > 0
