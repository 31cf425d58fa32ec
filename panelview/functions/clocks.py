"""Broadcast clock and duration expressions.

A broadcast day runs past midnight: clock ``2530`` on day ``20221231`` is
2023-01-01 01:30. Times are wall-clock values (``timestamp_ntz``), so adding
minutes never shifts on a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelview.functions.days import as_column, parse_day

# Highest hour a broadcast clock may carry: the day's clock runs up to 47:59.
MAX_CLOCK_HOUR = 47


def parse_minutes(text: str | Column) -> Column:
    """A duration written as a whole number (optional minus, digits) as an int, else null.

    ``015`` is 15; ``15.7``, ``x`` and values beyond the int range are null.
    """
    text = as_column(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def clock_offset_minutes(clock: str | Column) -> Column:
    """Minutes after the day's midnight for a four-digit ``HHmm`` clock, else null."""
    clock = as_column(clock)
    hh = F.substring(clock, 1, 2).try_cast("int")
    mm = F.substring(clock, 3, 2).try_cast("int")
    ok = clock.rlike(r"^[0-9]{4}\z")
    return F.when(ok & (hh <= MAX_CLOCK_HOUR) & (mm <= 59), hh * 60 + mm)


def broadcast_start(day: str | Column, clock: str | Column) -> Column:
    """Start of a viewing: midnight of the broadcast day plus the clock, as ``timestamp_ntz``."""
    offset = clock_offset_minutes(clock)
    midnight = parse_day(day).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", offset, midnight)


def viewing_end(start: str | Column, minutes: str | Column) -> Column:
    """Start plus a (possibly negative) number of minutes, in wall-clock arithmetic."""
    return F.timestamp_add("MINUTE", as_column(minutes), as_column(start))


def wall_minutes(ts: str | Column) -> Column:
    """Minutes from 1970-01-01 00:00 to a ``timestamp_ntz`` on the wall clock, whatever the session time zone."""
    ts = as_column(ts)
    return F.unix_date(ts.cast("date")) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def at_wall_minutes(minutes: str | Column) -> Column:
    """The ``timestamp_ntz`` that many minutes after 1970-01-01 00:00 on the wall clock."""
    minutes = as_column(minutes)
    day = F.date_from_unix_date(F.floor(minutes / 1440).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(mins=F.pmod(minutes, F.lit(1440)).cast("int"))
