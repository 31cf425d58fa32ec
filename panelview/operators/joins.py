"""Join helpers.

Lookups (class lists, channel overrides, the channel dictionary) are broadcast
only after their size in bytes is proven below a bound; above it the join falls
back to a shuffle join that Spark plans by size and adaptive execution may
still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in bytes of its values, that is broadcast to every task.
BROADCAST_BYTES = 64 << 20
# What a value takes besides its text.
VALUE_BYTES = 16


def fits(df: DataFrame, most: int) -> bool:
    """True when the values of ``df`` take at most ``most`` bytes; reads no more rows than could fit."""
    rows = most // (VALUE_BYTES * max(1, len(df.columns)))
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    size = df.limit(rows + 1).agg(F.count("*").alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("text")).first()
    return size["n"] * VALUE_BYTES * len(df.columns) + size["text"] <= most


def small_side(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, unchanged otherwise."""
    return F.broadcast(df) if fits(df, most) else df
