"""Loaders and enrichment agree with their SQL statements on the landed test tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, tables_dir
from panelview import jobs
from panelview.plans import enrichment, loaders

CASES = [
    (jobs.load_panel, loaders.LOAD_PANEL_SQL),
    (jobs.load_statements, loaders.LOAD_STATEMENTS_SQL),
    (jobs.load_viewing_classes, loaders.LOAD_VIEWING_CLASSES_SQL),
    (jobs.load_device_classes, loaders.LOAD_DEVICE_CLASSES_SQL),
    (jobs.load_channels, loaders.LOAD_CHANNELS_SQL),
    (jobs.load_channel_mapping, loaders.LOAD_CHANNEL_MAPPING_SQL),
    (jobs.enrich_viewing, enrichment.ENRICH_VIEWING_SQL),
    (jobs.join_panel_statements, enrichment.JOIN_PANEL_STATEMENTS_SQL),
    (jobs.statement_times, enrichment.STATEMENT_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert assert_same_rows(job(spark, d), sql, d) > 0
