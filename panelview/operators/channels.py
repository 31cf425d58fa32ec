"""Parse channel registry lines and choose one name per channel code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelview.functions.codes import registry_code, registry_name, registry_record
from panelview.functions.days import period_index
from panelview.sources.layouts import REGISTRY_ROOTS


def root_rank(roots: Sequence[str] = REGISTRY_ROOTS, column: str = "root") -> Column:
    """Position of a root in the precedence list (0 first); null for other roots."""
    expr = None
    for i, r in enumerate(roots):
        expr = F.when(F.col(column) == r, F.lit(i)) if expr is None else expr.when(F.col(column) == r, F.lit(i))
    return expr


def parse_registry_lines(lines: DataFrame, roots: Sequence[str] = REGISTRY_ROOTS) -> DataFrame:
    """Code and name of every non-empty registry line, with its root, rank and month.

    Output: ``root``, ``ROOT_RANK``, ``year``, ``month``, ``EMITTENTE_CODE``, ``CHANNEL``.
    """
    record = registry_record("line")
    return lines.where(F.col("line") != "").select(
        "root",
        root_rank(roots).alias("ROOT_RANK"),
        "year",
        "month",
        registry_code(record).alias("EMITTENTE_CODE"),
        registry_name(record).alias("CHANNEL"),
    )


def choice_key() -> Column:
    """Ordering that picks a code's name: latest month, then earliest root, then smallest name."""
    return F.struct(
        (-period_index("year", "month")).alias("p"),
        F.col("ROOT_RANK").alias("r"),
        F.col("CHANNEL").alias("n"),
    )


def one_name_per_code(parsed: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One ``(EMITTENTE_CODE, CHANNEL)`` per code (and per ``group`` columns).

    ``min`` of the choice key is insensitive to row order and repeated lines, so
    duplicates need no separate ``distinct``; partial aggregation runs before
    the shuffle and a code's lines never meet in one task uncombined.
    """
    return (
        parsed.groupBy(*group, "EMITTENTE_CODE")
        .agg(F.min(choice_key()).alias("k"))
        .select(*group, "EMITTENTE_CODE", F.col("k.n").alias("CHANNEL"))
    )
