"""Single-step jobs on a few landed rows made up for the tests, against results worked out by hand."""

from __future__ import annotations

import pytest
from oracle import FEED_TABLES, tables_dir
from panelview import steps

MONTHS = [(y, m) for y in range(2018, 2023) for m in range(1, 13) if (y, m) >= (2018, 10)]

VIEWINGS = [
    # code, minutes, viewing class, device class
    ("0001", "20", "1", "1"), ("0007", "30", "9", "2"), ("9994", "15", "4", "3"), ("9994", "14", "4", "3"), ("9994", "x", "5", "1"), (None, "10", None, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """One household of December 2022, and an unused line in every other month so that no month is missing."""
    folder = tmp_path_factory.mktemp("landed")
    at = {"year": 2022, "month": 12, "src_file": "f", "data": "20221205"}
    person = at | {"panel": "000001", "prg": "01", "tipo": "I"}
    unused = [{"year": y, "month": m, "src_file": "u", "line_no": i, "data": f"{y}{m:02d}01", "tipo": "X"} for i, (y, m) in enumerate(MONTHS)]
    rows = {
        "panel_days": unused + [person | {"line_no": 2, "fat_exp": "2000.5", "broadband": "1"}, person | {"line_no": 3, "data": "20221206", "fat_dot_exp": "3,7"}],
        "viewing_statements": unused + [
            person | {"line_no": n, "tipo_stm": "L", "emittente": e, "orai_live": "2530", "durata_live": d, "classificazione_ascolto": v, "classificazione_device": c}
            for n, (e, d, v, c) in enumerate(VIEWINGS, 100)
        ] + [person | {"line_no": 200 + n, "data": d} for n, d in enumerate(["20221231", "20230101", "20220230", "2022-12-5", None])],
        "viewing_class_days": [at | {"line_no": 1, "codice": "1", "descrizione": "Live"}, at | {"line_no": 2, "codice": "4", "descrizione": "App"},
                               at | {"line_no": 3, "codice": "9", "descrizione": "Other day", "data": "20221204"}],
        "device_class_days": [at | {"line_no": 1, "codice": "1", "descrizione": "TV"}, at | {"line_no": 2, "codice": "2", "descrizione": "PC"},
                              at | {"line_no": 3, "codice": "2", "descrizione": "Computer"}],
        "channel_registry_lines": [{"root": r, "year": y, "month": m, "line_no": 1, "line": "0001Channel One"} for r in ("national", "local", "circuit") for y, m in MONTHS],
        "channel_overrides": [{"code": "7", "canale": "Seven"}],
        "trial_statements": [],
    }
    for name in FEED_TABLES:
        schema = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").schema
        filled = [tuple(row.get(c) for c in schema.names) for row in rows[name]]
        spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_days_outside_the_span_or_the_calendar_go(spark, tables):
    kept = steps.date_range_rows(spark, tables).where("line_no >= 100")
    assert values(kept, "line_no") == [(n,) for n in (*range(100, 106), 200)]


def test_class_joins_take_the_description_of_the_day(spark, tables):
    device = steps.device_class_join(spark, tables).where("EMITTENTE is not null")
    assert values(device, "EMITTENTE", "DURATA_LIVE", "DESCRIZIONE_CLASSIFICAZIONE_DEVICE") == sorted([
        ("0001", "20", "TV"), ("0007", "30", "Computer"), ("0007", "30", "PC"), ("9994", "14", None), ("9994", "15", None), ("9994", "x", "TV")], key=str)
    viewing = steps.viewing_class_join(spark, tables).where("EMITTENTE is not null")
    assert values(viewing, "EMITTENTE", "DURATA_LIVE", "DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO") == sorted([
        ("0001", "20", "Live"), ("0007", "30", None), ("9994", "14", "App"), ("9994", "15", "App"), ("9994", "x", None)], key=str)


def test_override_names_meet_padded_codes(spark, tables):
    named = steps.channel_mapping_join(spark, tables).where("EMITTENTE is not null").distinct()
    assert {(r.EMITTENTE, r.CANALE) for r in named.collect()} == {("0001", None), ("0007", "Seven"), ("9994", None)}


def test_measures_are_typed_and_junk_is_null(spark, tables):
    typed = steps.typed_measures(spark, tables).where("src_file = 'f'")
    assert values(typed.where("FEED = 'panel'"), "line_no", "FAT_EXP") == [(2, 2000.5), (3, None)]
    minutes = values(typed.where("FEED = 'statements' and line_no < 200"), "line_no", "DURATA_LIVE")
    assert minutes == [(100, 20), (101, 30), (102, 15), (103, 14), (104, None), (105, 10)]


def test_name_weighted_minutes_and_internet_flag(spark, tables):
    got = steps.viewing_measures(spark, tables)
    assert values(got, "EMITTENTE", "CANALE", "DURATA_LIVE", "ASCOLTO_SPIEGATO", "OTT") == sorted([
        # Code 0007 has two device descriptions on the day, so its viewing comes twice.
        ("0001", "Channel One", 20, 40.01, "n"), ("0007", "Seven", 30, 60.015, "n"), ("0007", "Seven", 30, 60.015, "n"),
        ("9994", "ALTRO", 15, 2000.5 * 15 / 1000, "y"), ("9994", "ALTRO", 14, 2000.5 * 14 / 1000, "n"), ("9994", "ALTRO", None, None, "n"),
        (None, None, 10, 20.005, "n")], key=str)
