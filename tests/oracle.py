"""Compare DataFrames with SQL statements run by DuckDB over the landed test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = (
    "panel_days", "viewing_statements", "viewing_class_days", "device_class_days",
    "channel_registry_lines", "channel_overrides",
    "trial_statements",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize(value.item())
    return value


def sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    """The DataFrame and the SQL statement give the same multiset of rows (doubles to 1e-9 relative)."""
    cols = columns or spark_df.columns
    got = sorted((tuple(normalize(v) for v in r) for r in spark_df.select(*cols).collect()), key=sort_key)
    rel = duck(folder).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(close(x, y) for x, y in zip(g, w)), f"row {g} differs from expected {w}"
    return len(got)
