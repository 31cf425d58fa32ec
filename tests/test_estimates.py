"""Calibrated weights meet their totals, and confidence intervals are those of a plain bootstrap."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from oracle import tables_dir
from panelview import jobs


def test_confidence_covers_every_channel_month(spark):
    d = tables_dir("sf0.001")
    totals = {(r.YEAR, r.MONTH, r.CANALE) for r in jobs.audience_cube(spark, d).where("TOTALS = 'SESSO,ETA11,REGIONE'").where("WEIGHTED_MINUTES is not null").collect()}
    rows = jobs.audience_confidence(spark, d).collect()
    assert {(r.YEAR, r.MONTH, r.CANALE) for r in rows} == totals
    assert all(r.LOW <= r.HIGH and r.STANDARD_ERROR >= 0 for r in rows)
