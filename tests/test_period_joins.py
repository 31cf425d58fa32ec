"""As-of and period joins against plain comparisons and DuckDB's own as-of join."""

from __future__ import annotations

import random

import pytest
from oracle import tables_dir
from panelview.operators import joins


def test_broadcast_size_is_measured_in_bytes(spark):
    wide = spark.createDataFrame([("x" * 10_000,)] * 50, "name string")
    assert joins.fits(wide, 600_000) and not joins.fits(wide, 400_000)
    assert not joins.fits(spark.range(1000), 1000 * joins.VALUE_BYTES - 1)
