"""Weights, weighted minutes, channel-name resolution and the OTT flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelview.functions.days import as_column

# Name given to a viewing whose channel code neither the overrides nor the registries know.
OTHER_CHANNEL = "ALTRO"


def parse_weight(text: str | Column) -> Column:
    """An expansion weight written as a decimal number, as a double; ``3,7`` and junk give null."""
    text = as_column(text)
    return F.when(text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), text.try_cast("double"))


def weighted_minutes(weight: str | Column, minutes: str | Column) -> Column:
    """Weight times minutes over 1000, unrounded (weight first, so doubles stay exact)."""
    return (as_column(weight) * as_column(minutes)) / F.lit(1000)


def resolve_channel_name(override: str | Column, registry: str | Column, code: str | Column) -> Column:
    """Override name, else registry name, else ``ALTRO`` when there is a code, else null."""
    code = as_column(code)
    return F.coalesce(as_column(override), as_column(registry), F.when(code.isNotNull(), F.lit(OTHER_CHANNEL)))


@dataclass(frozen=True)
class OttRule:
    """When a viewing counts as internet (over-the-top) viewing.

    Defaults: at least 15 minutes, a broadband home, the catch-all channel
    ``9994``, viewing classes 4 and 5 and device classes 1, 3 and 5.
    """

    min_minutes: int = 15
    broadband: str = "1"
    channel_code: str = "9994"
    viewing_classes: Sequence[str] = ("4", "5")
    device_classes: Sequence[str] = ("1", "3", "5")


def ott_flag(
    minutes: str | Column,
    broadband: str | Column,
    code: str | Column,
    viewing_class: str | Column,
    device_class: str | Column,
    rule: OttRule = OttRule(),
) -> Column:
    """``'y'`` when all five conditions of ``rule`` hold, ``'n'`` otherwise (nulls included)."""
    cond = (
        (as_column(minutes) >= rule.min_minutes)
        & (as_column(broadband) == rule.broadband)
        & (as_column(code) == rule.channel_code)
        & as_column(viewing_class).isin(list(rule.viewing_classes))
        & as_column(device_class).isin(list(rule.device_classes))
    )
    return F.when(cond, F.lit("y")).otherwise(F.lit("n"))
