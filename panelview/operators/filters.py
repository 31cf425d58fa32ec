"""Row filters shared by the loaders.

Every predicate is written on the raw columns so Catalyst can push it into
the scan: month bounds reach Parquet statistics (or prune partitions of a
table partitioned by month), and day bounds compare text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelview.functions.days import day_in_range
from panelview.sources.files import months_in_range


def person_types(types: str | Sequence[str]) -> list[str]:
    """A single string is one type; a list is the types; an empty list keeps nothing."""
    return [types] if isinstance(types, str) else list(types)


def in_file_months(start: dt.date, end: dt.date, year: str = "year", month: str = "month") -> Column:
    """The row's file month is one the range touches (pushable bounds on ``year`` plus an exact test)."""
    months_in_range(start, end)
    y, m = F.col(year), F.col(month)
    lo, hi = start.year * 100 + start.month, end.year * 100 + end.month
    return y.between(start.year, end.year) & (y * 100 + m).between(lo, hi)


def from_file_month(first: tuple[int, int], year: str = "year", month: str = "month") -> Column:
    """The row's file month is ``first`` or later."""
    y, m = F.col(year), F.col(month)
    return (y >= first[0]) & (y * 100 + m >= first[0] * 100 + first[1])


def until_file_month(last: tuple[int, int], year: str = "year", month: str = "month") -> Column:
    """The row's file month is ``last`` or earlier."""
    y, m = F.col(year), F.col(month)
    return (y <= last[0]) & (y * 100 + m <= last[0] * 100 + last[1])


def filter_person_type(df: DataFrame, types: str | Sequence[str], column: str = "tipo") -> DataFrame:
    """Keep rows whose person type is exactly one of ``types`` (case-sensitive; null never matches)."""
    wanted = person_types(types)
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(wanted))


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "data") -> DataFrame:
    """Keep rows whose day is a real ``yyyyMMdd`` day from ``start`` to ``end``."""
    return df.where(day_in_range(column, start, end))


def require_months(df: DataFrame, start: dt.date, end: dt.date, feed: str,
                   keys: Sequence[str] = (), expected: Sequence[tuple] | None = None) -> None:
    """Fail naming the folder when a month the range touches has no rows in ``df``.

    ``df`` must already be cut to the range's months. With ``keys`` (such as a
    registry root) every expected key value needs every month. The check
    collects at most one row per key and month, never the data itself.
    """
    wanted = months_in_range(start, end)
    present = {tuple(r) for r in df.select(*keys, "year", "month").distinct().collect()}
    key_values = [tuple(k) for k in expected] if expected is not None else [()]
    for key in key_values:
        for y, m in wanted:
            if (*key, y, m) not in present:
                where = "/".join([feed, *key])
                raise FileNotFoundError(f"no files in {where}/year={y}/month={m:02d}")
