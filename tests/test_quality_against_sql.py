"""Panel, quality and flow queries agree with their SQL statements on the landed test tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, tables_dir
from panelview import jobs
from panelview.plans import flows, quality
from panelview.plans import panel as p

CASES = [
    (jobs.expand_days, p.EXPAND_DAYS_SQL),
    (jobs.expand_months, p.EXPAND_MONTHS_SQL),
    (jobs.panel_missing_days, p.PANEL_MISSING_DAYS_SQL),
    (jobs.panel_membership_spells, p.PANEL_MEMBERSHIP_SPELLS_SQL),
    (jobs.panel_daily_universe, p.PANEL_DAILY_UNIVERSE_SQL),
    (jobs.panel_file_layouts, p.PANEL_FILE_LAYOUTS_SQL),
    (jobs.statement_validation, quality.STATEMENT_VALIDATION_SQL),
    (jobs.panel_validation, quality.PANEL_VALIDATION_SQL),
    (jobs.duplicate_statements, quality.DUPLICATE_STATEMENTS_SQL),
    (jobs.late_statements, quality.LATE_STATEMENTS_SQL),
    (jobs.delivery_lag_daily, quality.DELIVERY_LAG_DAILY_SQL),
    (jobs.class_lookup_gaps, quality.CLASS_LOOKUP_GAPS_SQL),
    (jobs.registry_line_issues, quality.REGISTRY_LINE_ISSUES_SQL),
    (jobs.channel_name_history, quality.CHANNEL_NAME_HISTORY_SQL),
    (jobs.channel_name_conflicts, quality.CHANNEL_NAME_CONFLICTS_SQL),
    (jobs.overlapping_statements, quality.OVERLAPPING_STATEMENTS_SQL),
    (jobs.viewing_sessions, flows.VIEWING_SESSIONS_SQL),
    (jobs.channel_switches, flows.CHANNEL_SWITCHES_SQL),
    (jobs.audience_duplication, flows.AUDIENCE_DUPLICATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert assert_same_rows(job(spark, d), sql, d) > 0


STORE_CASES = [
    (jobs.enriched_viewing_build, "enrichment.ENRICHED_VIEWING_BUILD_SQL"),
    (jobs.channel_dictionary_merge, "loaders.LOAD_CHANNELS_SQL"),
    (jobs.panel_member_history, "stores.PANEL_MEMBER_HISTORY_SQL"),
]
