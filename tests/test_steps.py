"""Single-step jobs agree with their SQL statements on the landed test tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, tables_dir
from panelview import steps

CASES = [
    (steps.person_keys, steps.PERSON_KEYS_SQL),
    (steps.duration_rows, steps.DURATION_ROWS_SQL),
    (steps.statement_type_rows, steps.STATEMENT_TYPE_ROWS_SQL),
    (steps.person_type_rows, steps.PERSON_TYPE_ROWS_SQL),
    (steps.fixed_width_fields, steps.FIXED_WIDTH_FIELDS_SQL),
    (steps.distinct_channel_lines, steps.DISTINCT_CHANNEL_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, job, sql):
    d = tables_dir("odd")
    assert assert_same_rows(job(spark, d), sql, d) > 0


def test_conformed_steps_keep_every_row(spark):
    d = tables_dir("sf0.001")
    feeds_panel = spark.read.parquet(f"{d}/panel_days.parquet").count()
    feeds_statements = spark.read.parquet(f"{d}/viewing_statements.parquet").count()
    assert steps.conform_panel(spark, d).count() == feeds_panel
    assert steps.statement_layout(spark, d).count() == feeds_statements
    assert steps.channel_dictionary_join(spark, d).count() == feeds_statements
