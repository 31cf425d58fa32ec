"""From raw monthly files to enriched viewing, across the 2022-05 layout change.

The feed files are made up for the test: a panel whose April header spells
FAT.EXP and CSE3.0, statements without class columns in April, class lookups,
two registry roots and an override file.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelview.plans import enrichment, loaders
from panelview.sources import files

FEEDS = {
    "panel/year=2022/month=04/a.csv": """DATA|PANEL|PRG|TIPO|FAT.EXP|CSE3.0
20220429|000001|01|I|1900|3
20220430|000001|01|I|2000|3
""",
    "panel/year=2022/month=05/a.csv": """DATA|PANEL|PRG|TIPO|BROADBAND|FAT_EXP|CSE30
20220501|000001|01|I|1|2500|3
20220501|000002|01|G|2|1000|2
20220501|000003|01|I|1|4000|1
20220501|000004|01|X|1|3000|1
""",
    "statements/year=2022/month=04/a.csv": """DATA|PANEL|PRG|TIPO|TIPO STM|EMITTENTE|ORAI LIVE|DURATA LIVE
20220429|000001|01|I|L|0001|2000|10
20220430|000001|01|I|L|0001|2350|20
20220430|000001|01|I|L|9994|2530|30
""",
    "statements/year=2022/month=05/a.csv": """DATA|PANEL|PRG|TIPO|TIPO STM|EMITTENTE|ORAI LIVE|DURATA LIVE|TOTALE EMITTENTI|CLASSIFICAZIONE ASCOLTO|CLASSIFICAZIONE DEVICE
20220501|000001|01|I|L|9994|0900|15|0|4|1
20220501|000001|01|I|L|9994|1000|14|0|4|1
20220501|000001|01|I|L|9994|1100|20|0|1|1
20220501|000001|01|I|L|9994|1200|20|0|5|2
20220501|000002|01|G|L|9994|1300|20|0|4|1
20220501|000002|01|G|L|0003|1400|0|1|1|1
20220501|000002|01|G|L||1500|5|1|1|1
20220501|000002|01|G|L|0001|1600||1|1|1
20220501|000002|01|G|X|0001|1700|5|1|1|1
20220501|000004|01|X|L|0001|1800|5|1|1|1
20220501|000009|01|I|L|0001|1900|5|1|1|1
20220501|000001|01|I|V|0002|2400|20|1|4|1
""",
    "viewing_class/year=2022/month=05/a.csv": """DATA|CODICE|DESCRIZIONE
20220501|1|Linear
20220501|4|App
""",
    "device_class/year=2022/month=05/a.csv": """DATA|CODICE|DESCRIZIONE
20220501|1|TV
20220502|2|Console
""",
    "national/year=2022/month=04/a.txt": "0001One\n0002Two\n",
    "national/year=2022/month=05/a.txt": "0001One\n",
    "local/year=2022/month=04/a.txt": "0003\n",
    "local/year=2022/month=05/a.txt": "0002Two\n",
    "mapping.csv": "CODE;CANALE\n1;First\n",
}

# (PANEL_PRG, FAT_EXP, CANALE, device, viewing, start, end, minutes, weighted, OTT)
EXPECTED = {
    ("00000101", 2000.0, "First", None, None, "2022-04-30 23:50", "2022-05-01 00:10", 20, 40.0, "n"),
    ("00000101", 2000.0, "ALTRO", None, None, "2022-05-01 01:30", "2022-05-01 02:00", 30, 60.0, "n"),
    ("00000101", 2500.0, "ALTRO", "TV", "App", "2022-05-01 09:00", "2022-05-01 09:15", 15, 37.5, "y"),
    ("00000101", 2500.0, "ALTRO", "TV", "App", "2022-05-01 10:00", "2022-05-01 10:14", 14, 35.0, "n"),
    ("00000101", 2500.0, "ALTRO", "TV", "Linear", "2022-05-01 11:00", "2022-05-01 11:20", 20, 50.0, "n"),
    ("00000101", 2500.0, "ALTRO", None, None, "2022-05-01 12:00", "2022-05-01 12:20", 20, 50.0, "n"),
    ("00000201", 1000.0, "ALTRO", "TV", "App", "2022-05-01 13:00", "2022-05-01 13:20", 20, 20.0, "n"),
    ("00000201", 1000.0, "", "TV", "Linear", "2022-05-01 14:00", "2022-05-01 14:00", 0, 0.0, "n"),
    ("00000201", 1000.0, None, "TV", "Linear", "2022-05-01 15:00", "2022-05-01 15:05", 5, 5.0, "n"),
    ("00000101", 2500.0, "Two", "TV", "App", "2022-05-02 00:00", "2022-05-02 00:20", 20, 50.0, "n"),
}

START, END = dt.date(2022, 4, 30), dt.date(2022, 5, 1)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    root = tmp_path_factory.mktemp("feeds")
    for rel, text in FEEDS.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return root


def loaded(spark, root):
    r = str(root)
    panel = loaders.load_panel(files.read_monthly_feed(spark, f"{r}/panel", START, END), START, END)
    statements = loaders.load_statements(
        files.read_monthly_feed(spark, f"{r}/statements", START, END),
        files.read_monthly_feed(spark, f"{r}/viewing_class", dt.date(2022, 5, 1), END),
        files.read_monthly_feed(spark, f"{r}/device_class", dt.date(2022, 5, 1), END),
        START, END,
    )
    lines = files.read_registry_lines(spark, [("national", f"{r}/national"), ("local", f"{r}/local")], START, END)
    channels = loaders.load_channels(lines, START, END, roots=("national", "local"))
    mapping = loaders.load_channel_mapping(files.read_channel_overrides(spark, f"{r}/mapping.csv"))
    return panel, statements, channels, mapping


def test_golden_enrichment_from_files(spark, feeds):
    panel, statements, channels, mapping = loaded(spark, feeds)
    rows = enrichment.enrich_viewing(panel, statements, channels, mapping).collect()
    got = {
        (r.PANEL_PRG, r.FAT_EXP, r.CANALE, r.DESCRIZIONE_CLASSIFICAZIONE_DEVICE,
         r.DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO, r.INI_STM_ts.strftime("%Y-%m-%d %H:%M"),
         r.END_STM_ts.strftime("%Y-%m-%d %H:%M"), r.DURATA_LIVE, r.ASCOLTO_SPIEGATO, r.OTT)
        for r in rows
    }
    assert len(rows) == 10
    assert got == EXPECTED


def test_one_schema_for_old_new_and_mixed_ranges(spark, feeds):
    r = str(feeds)
    schemas = set()
    for start, end in [(dt.date(2022, 4, 1), dt.date(2022, 4, 30)), (dt.date(2022, 5, 1), dt.date(2022, 5, 31)),
                       (START, END)]:
        s = loaders.load_statements(
            files.read_monthly_feed(spark, f"{r}/statements", start, end),
            files.read_monthly_feed(spark, f"{r}/viewing_class", dt.date(2022, 5, 1), dt.date(2022, 5, 31)),
            files.read_monthly_feed(spark, f"{r}/device_class", dt.date(2022, 5, 1), dt.date(2022, 5, 31)),
            start, end,
        )
        schemas.add(s.schema.simpleString())
    assert len(schemas) == 1


def test_missing_month_and_reversed_range_fail(spark, feeds):
    with pytest.raises(FileNotFoundError, match="month=06"):
        files.read_monthly_feed(spark, f"{feeds}/panel", dt.date(2022, 5, 1), dt.date(2022, 6, 1))
    with pytest.raises(ValueError):
        files.read_monthly_feed(spark, f"{feeds}/panel", END, START)


def test_panel_headers_are_conformed(spark, feeds):
    panel, *_ = loaded(spark, feeds)
    rows = {(r.DATA, r.PANEL): (r.FAT_EXP, r.CSE30, r.BROADBAND) for r in panel.collect()}
    assert rows[("20220430", "000001")] == ("2000", "3", None)
    assert rows[("20220501", "000002")] == ("1000", "2", "2")
    assert ("20220429", "000001") not in rows and ("20220501", "000004") not in rows


def test_files_of_one_month_keep_their_own_headers_and_line_numbers(spark, tmp_path):
    folder = tmp_path / "year=2022" / "month=04"
    folder.mkdir(parents=True)
    (folder / "old.csv").write_text('DATA|PANEL|TIPO STM\n20220401|000001|L\n20220402|"a|""b"""|""\n')
    (folder / "new.csv").write_text("PANEL|DATA|CLASSIFICAZIONE DEVICE\n000002|20220403|4\n\n|20220404|5\n")
    rows = files.read_monthly_feed(spark, str(tmp_path), dt.date(2022, 4, 1), dt.date(2022, 4, 30)).collect()
    got = {(r.src_file.rsplit("/", 1)[1], r.line_no, r.year, r.month, r.data, r.panel, r.tipo_stm, r.classificazione_device)
           for r in rows}
    assert len(rows) == 4
    assert got == {
        ("old.csv", 2, 2022, 4, "20220401", "000001", "L", None),
        ("old.csv", 3, 2022, 4, "20220402", 'a|"b"', "", None),
        ("new.csv", 2, 2022, 4, "20220403", "000002", None, "4"),
        ("new.csv", 4, 2022, 4, "20220404", None, None, "5"),
    }


def test_lines_of_a_file_read_in_blocks_are_numbered_through(spark, tmp_path):
    folder = tmp_path / "year=2022" / "month=04"
    folder.mkdir(parents=True)
    for name, count in [("a.csv", 3000), ("b.csv", 500)]:
        (folder / name).write_text("DATA\n" + "".join(f"{n}\n" for n in range(2, count + 2)))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = files.read_monthly_feed(spark, str(tmp_path), dt.date(2022, 4, 1), dt.date(2022, 4, 30)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert len(rows) == 3500
    assert all(int(r.data) == r.line_no for r in rows)


def test_landed_statements_can_be_traced_to_file_and_line(spark, feeds, tmp_path):
    rows = files.land_statement_files(spark, f"{feeds}/statements", str(tmp_path / "landed")).collect()
    april, may = "statements/year=2022/month=04/a.csv", "statements/year=2022/month=05/a.csv"
    assert sorted((r.src_file, r.line_no) for r in rows) == [(april, n) for n in range(2, 5)] + [(may, n) for n in range(2, 14)]
    late = next(r for r in rows if (r.src_file, r.line_no) == (may, 9))
    assert (late.year, late.month, late.emittente, late.durata_live, late.classificazione_device) == (2022, 5, "0001", None, "1")
    assert all(r.classificazione_device is None for r in rows if r.src_file == april)


def test_text_of_files_is_not_shuffled(spark, tmp_path):
    folder = tmp_path / "year=2022" / "month=04"
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("DATA|PANEL\n20220401|1\n20220402|2\n")
    rows = files.read_monthly_feed(spark, str(tmp_path))
    assert sorted((r["panel"], r["line_no"]) for r in rows.collect()) == [("1", 2), ("2", 3)]
    # The size of files is unknown before they are read, so the plan itself has to ask for it.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") >= 2


def test_filters_do_not_parse_a_line_again(spark, feeds):
    """However often filters use the columns of a feed, its lines are parsed in one place of the plan."""
    day = dt.date(2022, 4, 1), dt.date(2022, 5, 31)
    panel = loaders.load_panel(files.read_monthly_feed(spark, f"{feeds}/panel", *day), *day, check_months=False)
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_month_without_records_fails(spark, tmp_path):
    folder = tmp_path / "year=2022/month=04"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("DATA|PANEL\n\n")
    day = dt.date(2022, 4, 1), dt.date(2022, 4, 30)
    assert files.read_monthly_feed(spark, str(tmp_path), *day).count() == 0
    with pytest.raises(FileNotFoundError, match="year=2022/month=04"):
        files.read_monthly_feed(spark, str(tmp_path), *day, every_month=True)
