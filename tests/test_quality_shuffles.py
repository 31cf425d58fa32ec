"""Quality checks bring the lines of a feed together once, however many steps follow."""

from panelview.plans import quality
from panelview.sources.layouts import STATEMENT_DATA_COLUMNS

STATEMENT = ", ".join(f"{c} string" for c in STATEMENT_DATA_COLUMNS) + ", year int, month int, src_file string, line_no long"


def statement(line_no, minutes="5", panel="1", src_file="a"):
    return ("20221205", panel, "01", "I", "L", "0001", "2000", minutes, None, None, None, 2022, 12, src_file, line_no)


def shuffles(df):
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_statements_are_shuffled_once_and_copies_go(spark):
    rows = [statement(2), statement(2), statement(3), statement(2, src_file="b"), statement(4, panel="9"), statement(5, panel=None), statement(5, panel=None)]
    feed = spark.createDataFrame(rows, STATEMENT)
    panel = spark.createDataFrame([("20221205", "1", "01")] * 2, "DATA string, PANEL string, PRG string")
    checked = quality.statement_checks(feed, panel)
    found = sorted((r["src_file"], r["line_no"], r["DROP_REASON"]) for r in checked.collect())
    assert found == [("a", 2, None), ("a", 3, None), ("a", 4, "no_panel"), ("a", 5, "no_panel"), ("b", 2, None)]
    assert shuffles(checked) == 2  # One of the lines, one of the panel's person-days.


def test_equal_statements_are_counted_after_one_shuffle(spark):
    rows = [statement(2), statement(2), statement(3), statement(4, "6"), statement(5, panel=None), statement(6, panel=None)]
    groups = quality.duplicate_statements(spark.createDataFrame(rows, STATEMENT), STATEMENT_DATA_COLUMNS)
    assert sorted((r["panel"] or "", r["ROWS"], r["LINES"]) for r in groups.collect()) == [("", 2, 2), ("1", 3, 2)]
    assert shuffles(groups) == 1


def test_panel_lines_are_shuffled_once_and_repeats_flagged(spark):
    columns = ["data", "panel", "prg", "tipo", "fat_exp", "fat_dot_exp", "src_file", "line_no"]
    rows = [("20221205", p, "01", "I", "2.5", None, "a", n) for p, n in [("1", 2), ("1", 2), ("2", 3), ("2", 4), (None, 5), (None, 6)]]
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in columns)
    checked = quality.panel_checks(spark.createDataFrame(rows, schema))
    assert sorted((r["line_no"], r["ISSUE"]) for r in checked.collect()) == [
        (2, None), (3, "repeated_person_day"), (4, "repeated_person_day"), (5, None), (6, None)]
    assert shuffles(checked) == 1
