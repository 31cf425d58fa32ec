"""Column functions and small operators on hand-built rows, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelview.functions.clocks import broadcast_start, parse_minutes, viewing_end
from panelview.functions.codes import pad_channel_code, person_key, registry_code, registry_name, registry_record
from panelview.functions.days import days_between, months_between_days, parse_day
from panelview.functions.measures import parse_weight
from panelview.operators.channels import one_name_per_code, parse_registry_lines
from panelview.operators.filters import filter_person_type


def one_col(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_broadcast_start_runs_past_midnight(spark):
    rows = [("20221231", "2530"), ("20240228", "2400"), ("20220501", "4759"), ("20220501", "0000")]
    df = spark.createDataFrame(rows, "d string, t string").select(broadcast_start("d", "t").alias("s"))
    assert [r.s for r in df.collect()] == [
        dt.datetime(2023, 1, 1, 1, 30), dt.datetime(2024, 2, 29, 0, 0),
        dt.datetime(2022, 5, 2, 23, 59), dt.datetime(2022, 5, 1, 0, 0),
    ]


def test_bad_clocks_and_days_give_null_start(spark):
    rows = [("20220501", "4800"), ("20220501", "1075"), ("20220501", "200"), ("20220501", None),
            ("20220431", "1000"), ("2022-05-01", "1000"), (None, "1000")]
    df = spark.createDataFrame(rows, "d string, t string").select(broadcast_start("d", "t").alias("s"))
    assert [r.s for r in df.collect()] == [None] * len(rows)


def test_end_is_wall_clock_arithmetic(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame([("20220327", "0130", 60), ("20220501", "1000", -5)], "d string, t string, m int")
        out = df.select(viewing_end(broadcast_start("d", "t"), "m").alias("e")).collect()
        assert [r.e for r in out] == [dt.datetime(2022, 3, 27, 2, 30), dt.datetime(2022, 5, 1, 9, 55)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_minutes_and_weights_parse_strictly(spark):
    minutes = one_col(spark, ["015", "15.7", "x", "-5", None, "99999999999"]).select(parse_minutes("v").alias("m"))
    assert [r.m for r in minutes.collect()] == [15, None, None, -5, None, None]
    weights = one_col(spark, ["1,5", "2000", "3.7", None, "abc"]).select(parse_weight("v").alias("w"))
    assert [r.w for r in weights.collect()] == [None, 2000.0, 3.7, None, None]


def test_codes_and_person_key(spark):
    codes = one_col(spark, ["7", "12345", "0040", None]).select(pad_channel_code("v").alias("c"))
    assert [r.c for r in codes.collect()] == ["0007", "1234", "0040", None]
    keys = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None)], "p string, g string")
    assert [r.k for r in keys.select(person_key("p", "g").alias("k")).collect()] == ["123", "123", None]


def test_registry_lines_parse(spark):
    # Made-up registry lines: a code-only line, a pipe-split line, trailing spaces, an over-long name.
    lines = ["0003", "0003A|B", "0001Name with spaces     ", "0002" + "x" * 120]
    df = one_col(spark, lines).select(
        registry_code(registry_record("v")).alias("c"), registry_name(registry_record("v")).alias("n")
    )
    assert [(r.c, r.n) for r in df.collect()] == [
        ("0003", ""), ("0003", "A"), ("0001", "Name with spaces"), ("0002", "x" * 100),
    ]


def test_one_name_per_code_prefers_latest_month_then_root_then_name(spark):
    lines = spark.createDataFrame(
        [("national", 2022, 4, "0001old"), ("national", 2022, 5, "0001nat"), ("local", 2022, 5, "0001loc"),
         ("local", 2022, 5, "0002zz"), ("local", 2022, 5, "0002aa"), ("circuit", 2022, 5, ""),
         ("national", 2022, 5, "0001nat")],
        "root string, year int, month int, line string",
    )
    names = {r.EMITTENTE_CODE: r.CHANNEL for r in one_name_per_code(parse_registry_lines(lines)).collect()}
    assert names == {"0001": "nat", "0002": "aa"}


def test_person_types(spark):
    df = spark.createDataFrame([("I",), ("G",), ("i",), (None,), ("X",)], "tipo string")
    assert filter_person_type(df, "I").count() == 1
    assert filter_person_type(df, "IG").count() == 0
    assert filter_person_type(df, []).count() == 0
    assert filter_person_type(df, ["I", "G"]).count() == 2


def test_day_and_month_lists(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1), dt.date(2023, 1, 2)), (dt.date(2023, 1, 31), dt.date(2023, 2, 1)),
         (dt.date(2023, 1, 20), dt.date(2023, 1, 10))],
        "a date, b date",
    ).select(days_between("a", "b").alias("d"), months_between_days("a", "b").alias("m"))
    rows = df.collect()
    assert rows[0].d == [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    assert rows[1].m == [dt.date(2023, 1, 1), dt.date(2023, 2, 1)]
    assert rows[2].d == [] and rows[2].m == []


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)),
       st.integers(min_value=0, max_value=47), st.integers(min_value=0, max_value=59),
       st.integers(min_value=-1440, max_value=1440))
def test_times_agree_with_datetime(spark, day, hh, mm, minutes):
    df = spark.createDataFrame([(day.strftime("%Y%m%d"), f"{hh:02d}{mm:02d}", minutes)], "d string, t string, m int")
    row = df.select(broadcast_start("d", "t").alias("s"), viewing_end(broadcast_start("d", "t"), "m").alias("e")).first()
    start = dt.datetime(day.year, day.month, day.day) + dt.timedelta(hours=hh, minutes=mm)
    assert row.s == start and row.e == start + dt.timedelta(minutes=minutes)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="0123456789-", min_size=0, max_size=9))
def test_parse_day_matches_python(spark, text):
    got = spark.createDataFrame([(text,)], "v string").select(parse_day("v").alias("d")).first().d
    try:
        want = dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 and text.isdigit() else None
    except ValueError:
        want = None
    assert got == want


@pytest.mark.parametrize("bad", ["20210431", "20210229", "2021-03-04", "", "2021030"])
def test_parse_day_rejects(spark, bad):
    assert spark.createDataFrame([(bad,)], "v string").select(parse_day("v").alias("d")).first().d is None
