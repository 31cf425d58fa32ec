"""Channels that go by nearly the same name under different codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.operators.similarity import similar_texts


def channel_entries(parsed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct (CODE, NAME) of registries and overrides, names in lower case with single spaces."""
    listed = parsed.select(F.col("EMITTENTE_CODE").alias("CODE"), F.col("CHANNEL").alias("NAME"))
    named = listed.unionAll(mapping.select("CODE", F.col("CANALE").alias("NAME")))
    plain = F.trim(F.regexp_replace(F.lower("NAME"), " +", " "))
    return named.select("CODE", plain.alias("NAME")).where(F.col("CODE").isNotNull() & (F.col("NAME") != "")).distinct()


def channel_name_matches(entries: DataFrame, percent: int = 15) -> DataFrame:
    """Pairs of entries with different codes whose names differ in at most ``percent`` of the longer name's characters."""
    found = similar_texts(entries, "NAME", percent)
    mirrored = found.where("SHORTER != LONGER").select(F.col("LONGER").alias("NAME_A"), F.col("SHORTER").alias("NAME_B"), "EDITS")
    names = found.select(F.col("SHORTER").alias("NAME_A"), F.col("LONGER").alias("NAME_B"), "EDITS").unionAll(mirrored)
    a, b = (entries.select(F.col("CODE").alias(f"CODE_{s}"), F.col("NAME").alias(f"NAME_{s}")) for s in "AB")
    pairs = names.join(a, "NAME_A").join(b, "NAME_B").where("CODE_A < CODE_B")
    return pairs.select("CODE_A", "NAME_A", "CODE_B", "NAME_B", "EDITS")
