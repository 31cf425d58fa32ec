"""Turn landed rows of different header layouts into one conformed schema.

One ``select`` per table: each conformed column is the first landed spelling
that is filled, where old spellings only count for the months that used them.
Absent landed columns become typed string nulls, so the schema never depends
on the range that was read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelview.operators.filters import from_file_month, until_file_month
from panelview.sources.layouts import NEW_LAYOUT_COLUMNS, NEW_LAYOUT_FROM, PANEL_COLUMNS, panel_spellings


def string_null() -> Column:
    return F.lit(None).cast("string")


def landed_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else string_null()


def conformed_panel_columns(df: DataFrame) -> list[Column]:
    """The twenty panel columns from a landed panel, whichever header spellings its files used."""
    out = []
    for column in PANEL_COLUMNS:
        choices = []
        for sp in panel_spellings(column):
            value = landed_or_null(df, sp.landed)
            if sp.until is not None:
                value = F.when(until_file_month(sp.until), value)
            choices.append(value)
        out.append((F.coalesce(*choices) if len(choices) > 1 else choices[0]).alias(column))
    return out


def statement_layout_columns(df: DataFrame) -> list[Column]:
    """The eleven statement columns; the three new-layout ones are null in files before 2022-05."""
    out = []
    for column in ("DATA", "PANEL", "PRG", "TIPO", "TIPO_STM", "EMITTENTE", "ORAI_LIVE", "DURATA_LIVE",
                   *NEW_LAYOUT_COLUMNS):
        value = landed_or_null(df, column.lower())
        if column in NEW_LAYOUT_COLUMNS:
            value = F.when(from_file_month(NEW_LAYOUT_FROM), value).otherwise(string_null())
        out.append(value.alias(column))
    return out


def null_columns(names: Iterable[str]) -> list[Column]:
    return [string_null().alias(n) for n in names]
