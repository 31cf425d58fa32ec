"""Column expressions for broadcast days written ``yyyyMMdd``.

Feed files write days as eight-digit text. Comparing that text is what lets
filters reach the Parquet or CSV scan, so range checks stay on the string and
only the validity test parses it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day: str | Column) -> Column:
    """The day as a ``date`` when it is exactly eight digits naming a real calendar day, else null.

    Validated with integer arithmetic (month 1-12, day within the month's
    length) rather than a date-pattern parser, which costs several times
    more per row; ``20210431`` and ``2021-03-04`` give null.
    """
    day = as_column(day)
    y = F.substring(day, 1, 4).try_cast("int")
    m = F.substring(day, 5, 2).try_cast("int")
    d = F.substring(day, 7, 2).try_cast("int")
    month_length = F.when(m.between(1, 12), F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    real = day.rlike(r"^[0-9]{8}\z") & (d >= 1) & (d <= month_length)
    return F.when(real, F.make_date(y, m, d))


def is_real_day(day: str | Column) -> Column:
    """True for a real ``yyyyMMdd`` day; false (never null) otherwise."""
    return F.coalesce(parse_day(day).isNotNull(), F.lit(False))


def day_text(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def day_in_range(day: str | Column, start: dt.date, end: dt.date) -> Column:
    """A real day between ``start`` and ``end``, both included.

    The bounds compare as text so the predicate is pushed to the scan; the
    parse only rejects impossible days such as ``20210431``.
    """
    day = as_column(day)
    return day.between(day_text(start), day_text(end)) & parse_day(day).isNotNull()


def year_of(day: str | Column) -> Column:
    """Year of a valid ``yyyyMMdd`` day, as an int."""
    return F.substring(as_column(day), 1, 4).try_cast("int")


def month_of(day: str | Column) -> Column:
    """Month number (1-12) of a valid ``yyyyMMdd`` day, as an int."""
    return F.substring(as_column(day), 5, 2).try_cast("int")


def period_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return as_column(year) * 12 + as_column(month) - 1


def days_between(first: str | Column, last: str | Column) -> Column:
    """Every date from ``first`` to ``last`` inclusive; empty when reversed or null."""
    first, last = as_column(first), as_column(last)
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def months_between_days(first: str | Column, last: str | Column) -> Column:
    """First day of every month touched from ``first`` to ``last``; empty when reversed.

    The sequence runs between the truncated months, so 31 January to 1 February
    yields both months.
    """
    first, last = as_column(first), as_column(last)
    return F.when(
        first <= last,
        F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
