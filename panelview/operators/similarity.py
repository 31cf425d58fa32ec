"""Pairs of texts that differ in few characters, found without comparing all pairs.

Two texts, the longer with L characters, match when they differ in at most k
edits, k being a share of L. The longer one is cut into k + 1 pieces. An edit
spoils at most one piece, so at least one is found whole in the shorter text,
near its old place. Pieces are joined by equality, and only texts that share a
piece are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_texts(texts: DataFrame, column: str, percent: int) -> DataFrame:
    """(SHORTER, LONGER, EDITS): every pair of values of ``column`` that matches, each value with itself included.

    EDITS is the fewest characters inserted, deleted or replaced, at most ``percent``
    of the longer text's length. Of texts of equal length, the smaller counts as the
    shorter. Nulls and empty texts match nothing.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be at least 0 and below 100")
    values = texts.select(F.col(column).alias("TEXT"), F.length(column).alias("SIZE")).where("SIZE > 0").distinct()
    edits = f"L * {percent} div 100"
    # Piece I of a text of length L starts after CUT characters and is WIDE characters long.
    pieces = {"CUT": F.expr("I * L div (K + 1)"), "WIDE": F.expr("(I + 1) * L div (K + 1) - I * L div (K + 1)")}

    longer = (
        values.withColumn("L", F.col("SIZE")).withColumn("K", F.expr(edits))
        .withColumn("I", F.explode(F.expr("sequence(0L, K)"))).withColumns(pieces)
        .select(F.col("TEXT").alias("LONGER"), "L", "K", "I", F.expr("substring(TEXT, int(CUT + 1), int(WIDE))").alias("PIECE"))
    )
    # With I edits at most before the piece and K - I after it, it moves only so far from either end.
    first = "greatest(0, CUT - I, CUT + SIZE - L - (K - I))"
    last = "least(SIZE - WIDE, CUT + I, CUT + SIZE - L + (K - I))"
    shorter = (
        values.withColumn("L", F.explode(F.expr(f"sequence(SIZE, int(SIZE * 100L div {100 - percent}) + 1)")))
        .withColumn("K", F.expr(edits)).where("L - K <= SIZE")
        .withColumn("I", F.explode(F.expr("sequence(0L, K)"))).withColumns(pieces)
        .withColumn("AT", F.explode(F.expr(f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END")))
        .select(F.col("TEXT").alias("SHORTER"), "L", "I", F.expr("substring(TEXT, int(AT + 1), int(WIDE))").alias("PIECE"))
    )
    candidates = shorter.join(longer, ["L", "I", "PIECE"]).where(
        (F.length("SHORTER") < F.col("L")) | (F.col("SHORTER") <= F.col("LONGER"))
    ).select("SHORTER", "LONGER", "K").distinct()
    measured = candidates.withColumn("EDITS", F.levenshtein("SHORTER", "LONGER"))
    return measured.where("EDITS <= K").select("SHORTER", "LONGER", "EDITS")
