"""Wall-clock results around a daylight-saving change do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from panelview.functions.clocks import parse_minutes
from panelview.plans.audience import hourly_channel_audience
from panelview.plans.quality import overlapping_statements


@pytest.fixture(params=["UTC", "Europe/Rome"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_of_a_viewing_in_the_skipped_hour(spark, zone):
    viewing = spark.sql("""
        SELECT 'A' AS CANALE, 1000D AS FAT_EXP, TIMESTAMP_NTZ '2022-03-27 02:10:00' AS INI_STM_ts,
               TIMESTAMP_NTZ '2022-03-27 03:05:00' AS END_STM_ts, 55 AS DURATA_LIVE""")
    got = {r.HOUR: r.WEIGHTED_MINUTES for r in hourly_channel_audience(viewing).collect()}
    assert got == {dt.datetime(2022, 3, 27, 2): 50.0, dt.datetime(2022, 3, 27, 3): 5.0}


def test_overlap_across_the_skipped_hour(spark, zone):
    lines = spark.sql("""
        SELECT '20220327' AS data, '1' AS panel, '01' AS prg, 'f' AS src_file, n AS line_no, 60 AS DURATA_LIVE,
               TIMESTAMP_NTZ '2022-03-27 01:30:00' AS INI_STM_ts, TIMESTAMP_NTZ '2022-03-27 02:30:00' AS END_STM_ts
        FROM VALUES (1L), (2L) AS t(n)""")
    assert [r.OVERLAP_MINUTES for r in overlapping_statements(lines).collect()] == [60]


def test_a_number_before_a_line_break_is_not_a_number(spark):
    assert spark.sql("SELECT '15\\n' AS t").select(parse_minutes("t")).first()[0] is None
