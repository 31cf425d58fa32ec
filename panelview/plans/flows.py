"""Viewing flows: sessions, channel switches, audience duplication and long-run channel attention."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry

from panelview.plans.audience import on_enriched_sql, with_year_month
from panelview.session import shared_folder


def viewing_sessions(enriched: DataFrame) -> DataFrame:
    """Continuous sessions per person and channel, merging viewings that overlap or touch.

    Identical intervals are first collapsed with their counts and minutes, which
    makes the order by (start, end) total; then a session opens whenever a start lies
    after the latest end seen so far. Viewings are shuffled once, by person and
    channel, and every step works on that partitioning.
    """
    v = enriched.where(
        F.col("PANEL_PRG").isNotNull() & F.col("CANALE").isNotNull() & F.col("INI_STM_ts").isNotNull()
        & F.col("END_STM_ts").isNotNull() & (F.col("DURATA_LIVE") >= 0)
    )
    dealt = v.select("PANEL_PRG", "CANALE", "INI_STM_ts", "END_STM_ts", "DURATA_LIVE").repartition("PANEL_PRG", "CANALE")
    intervals = dealt.groupBy("PANEL_PRG", "CANALE", "INI_STM_ts", "END_STM_ts").agg(
        F.count(F.lit(1)).alias("N"), F.sum("DURATA_LIVE").cast("bigint").alias("M")
    )
    order = Window.partitionBy("PANEL_PRG", "CANALE").orderBy("INI_STM_ts", "END_STM_ts")
    reach = F.max("END_STM_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = intervals.withColumn("_new", F.when(reach.isNull() | (F.col("INI_STM_ts") > reach), 1).otherwise(0))
    sessions = opened.withColumn("_s", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("PANEL_PRG", "CANALE", "_s").agg(
        F.min("INI_STM_ts").alias("SESSION_START"),
        F.max("END_STM_ts").alias("SESSION_END"),
        F.sum("N").alias("STATEMENTS"),
        F.sum("M").alias("MINUTES"),
    ).drop("_s")


def channel_switches(enriched: DataFrame) -> DataFrame:
    """Per day, how often viewers moved from one channel name to the next (null counts as a name)."""
    v = enriched.where(F.col("PANEL_PRG").isNotNull() & F.col("INI_STM_ts").isNotNull()).select(
        "DATA", "PANEL_PRG", "INI_STM_ts", "END_STM_ts", "CANALE"
    )
    order = Window.partitionBy("DATA", "PANEL_PRG").orderBy(
        F.col("INI_STM_ts").asc(), F.col("END_STM_ts").asc_nulls_last(), F.col("CANALE").asc_nulls_last()
    )
    nxt = v.withColumn("TO_CANALE", F.lead("CANALE").over(order)).withColumn(
        "_has_next", F.lead(F.lit(1)).over(order).isNotNull()
    )
    moves = nxt.where(F.col("_has_next") & ~F.col("CANALE").eqNullSafe(F.col("TO_CANALE")))
    return moves.groupBy("DATA", F.col("CANALE").alias("FROM_CANALE"), "TO_CANALE").agg(
        F.count(F.lit(1)).alias("SWITCHES")
    )


PAIR_SCHEMA = "YEAR int, MONTH int, CANALE_A string, CANALE_B string, SHARED long"


def _block_cooccurrence(block: pd.DataFrame) -> pd.DataFrame:
    """Channel-pair co-viewing counts of one block of persons, as a person-by-channel matrix product."""
    year, month = int(block["YEAR"].iloc[0]), int(block["MONTH"].iloc[0])
    channels = np.array(sorted(block["CANALE"].unique()), dtype=object)
    c_idx = np.searchsorted(channels, block["CANALE"].to_numpy(dtype=object))
    p_idx, _ = pd.factorize(block["PANEL_PRG"])
    m = np.zeros((int(p_idx.max()) + 1, len(channels)), dtype=np.float32)
    m[p_idx, c_idx] = 1.0
    counts = m.T @ m
    a, b = np.nonzero(np.triu(counts, k=1))
    return pd.DataFrame({
        "YEAR": year, "MONTH": month,
        "CANALE_A": channels[a], "CANALE_B": channels[b],
        "SHARED": counts[a, b].round().astype(np.int64),
    })


def audience_duplication(enriched: DataFrame, persons_per_block: int = 20_000) -> DataFrame:
    """Per month and pair of channels: persons who watched both, and each audience's size.

    Persons are hashed into blocks; each (month, block) builds its
    person-by-channel matrix and multiplies it by its transpose, giving
    channel-pair counts without one row per person and pair. Block counts
    then add up per pair. The number of blocks grows with the audience so a
    block's matrix stays bounded. The audience is kept in a checkpoint, since
    its size, the pairs and the totals all need it.
    """
    shared_folder(enriched.sparkSession)
    audience = with_year_month(
        enriched.where(F.col("CANALE").isNotNull() & F.col("PANEL_PRG").isNotNull() & (F.col("DURATA_LIVE") > 0))
    ).select("YEAR", "MONTH", "CANALE", "PANEL_PRG").distinct().checkpoint()
    persons = audience.agg(F.approx_count_distinct("PANEL_PRG")).first()[0] or 0
    blocks = max(1, math.ceil(persons / persons_per_block))
    blocked = audience.withColumn("BLOCK", F.pmod(F.xxhash64("PANEL_PRG"), F.lit(blocks)))
    pairs = blocked.groupBy("YEAR", "MONTH", "BLOCK").applyInPandas(_block_cooccurrence, PAIR_SCHEMA)
    shared = pairs.groupBy("YEAR", "MONTH", "CANALE_A", "CANALE_B").agg(F.sum("SHARED").alias("SHARED"))
    sizes = audience.groupBy("YEAR", "MONTH", "CANALE").agg(F.count(F.lit(1)).alias("N"))
    a = sizes.select("YEAR", "MONTH", F.col("CANALE").alias("CANALE_A"), F.col("N").alias("A_PERSONS"))
    b = sizes.select("YEAR", "MONTH", F.col("CANALE").alias("CANALE_B"), F.col("N").alias("B_PERSONS"))
    return shared.join(a, ["YEAR", "MONTH", "CANALE_A"]).join(b, ["YEAR", "MONTH", "CANALE_B"]).select(
        "YEAR", "MONTH", "CANALE_A", "CANALE_B", "SHARED", "A_PERSONS", "B_PERSONS"
    )


def channel_flow_rank(switches: DataFrame, damping: float = 0.85, doublings: int = 8,
                      block_size: int = 1024) -> DataFrame:
    """Stationary share of attention per channel in the switching flow (a PageRank fixed point).

    The fixed point SCORE = d * P'SCORE + c * 1 has a scalar c (teleport plus
    the mass of channels without outgoing switches, spread evenly), so
    SCORE = u / sum(u) with u = sum over k of (d P')^k 1. The series is summed
    by doubling on Spark's distributed block matrices: u <- u + A u and
    A <- A A, so ``doublings`` multiplications cover 2^doublings terms (the
    remainder is below damping^256 for the default). Channels are indexed
    in order of name and the numbers are kept in a checkpoint, so that every
    use of them agrees.
    """
    edges = (
        switches.where(F.col("FROM_CANALE").isNotNull() & F.col("TO_CANALE").isNotNull())
        .groupBy(F.col("FROM_CANALE").alias("A"), F.col("TO_CANALE").alias("B"))
        .agg(F.sum("SWITCHES").alias("W"))
    )
    edges = edges.withColumn("P", F.col("W") / F.sum("W").over(Window.partitionBy("A")))
    nodes = edges.select(F.col("A").alias("CANALE")).union(edges.select(F.col("B").alias("CANALE"))).distinct()
    shared_folder(switches.sparkSession)
    index = nodes.orderBy("CANALE").rdd.map(lambda r: r[0]).zipWithIndex().toDF("CANALE string, I long").checkpoint()
    n = index.count()
    if n == 0:
        return index.select("CANALE", F.lit(None).cast("double").alias("SCORE"))
    ia = index.select(F.col("CANALE").alias("A"), F.col("I").alias("IA"))
    ib = index.select(F.col("CANALE").alias("B"), F.col("I").alias("IB"))
    entries = edges.join(ia, "A").join(ib, "B").select("IB", "IA", (F.lit(damping) * F.col("P")).alias("V"))
    a = CoordinateMatrix(entries.rdd.map(lambda r: MatrixEntry(r[0], r[1], r[2])), n, n).toBlockMatrix(
        block_size, block_size
    ).cache()
    u = CoordinateMatrix(index.rdd.map(lambda r: MatrixEntry(r[1], 0, 1.0)), n, 1).toBlockMatrix(block_size, 1)
    for step in range(doublings):
        u = u.add(a.multiply(u)).cache()
        if step + 1 < doublings:
            a = a.multiply(a).cache()
    values = u.toCoordinateMatrix().entries.map(lambda e: (int(e.i), float(e.value))).toDF(["I", "U"])
    scored = index.join(values, "I")
    total = scored.agg(F.sum("U")).first()[0]
    return scored.select("CANALE", (F.col("U") / total).alias("SCORE"))


# Reference statements (DuckDB) over the whole span, person types I and G.
VIEWING_SESSIONS_SQL = on_enriched_sql("""
SELECT PANEL_PRG, CANALE, min(INI_STM_ts) AS SESSION_START, max(END_STM_ts) AS SESSION_END,
       CAST(sum(N) AS BIGINT) AS STATEMENTS, CAST(sum(M) AS BIGINT) AS MINUTES
FROM (
  SELECT *, sum(CASE WHEN R IS NULL OR INI_STM_ts > R THEN 1 ELSE 0 END)
              OVER (PARTITION BY PANEL_PRG, CANALE ORDER BY INI_STM_ts, END_STM_ts ROWS UNBOUNDED PRECEDING) AS S
  FROM (
    SELECT *, max(END_STM_ts) OVER (PARTITION BY PANEL_PRG, CANALE ORDER BY INI_STM_ts, END_STM_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS R
    FROM (SELECT PANEL_PRG, CANALE, INI_STM_ts, END_STM_ts, count(*) AS N, sum(DURATA_LIVE) AS M
          FROM E WHERE PANEL_PRG IS NOT NULL AND CANALE IS NOT NULL AND INI_STM_ts IS NOT NULL
            AND END_STM_ts IS NOT NULL AND DURATA_LIVE >= 0
          GROUP BY PANEL_PRG, CANALE, INI_STM_ts, END_STM_ts)
  )
) GROUP BY PANEL_PRG, CANALE, S
""")

CHANNEL_SWITCHES_SQL = on_enriched_sql("""
SELECT DATA, CANALE AS FROM_CANALE, NXT AS TO_CANALE, count(*) AS SWITCHES
FROM (
  SELECT DATA, CANALE, lead(CANALE) OVER w AS NXT, lead(1) OVER w AS HAS
  FROM E WHERE PANEL_PRG IS NOT NULL AND INI_STM_ts IS NOT NULL
  WINDOW w AS (PARTITION BY DATA, PANEL_PRG ORDER BY INI_STM_ts, END_STM_ts NULLS LAST, CANALE NULLS LAST)
) WHERE HAS IS NOT NULL AND CANALE IS DISTINCT FROM NXT
GROUP BY DATA, CANALE, NXT
""")

AUDIENCE_DUPLICATION_SQL = on_enriched_sql("""
SELECT a.YEAR, a.MONTH, a.CANALE AS CANALE_A, b.CANALE AS CANALE_B, count(*) AS SHARED,
       any_value(sa.N) AS A_PERSONS, any_value(sb.N) AS B_PERSONS
FROM AUD a
JOIN AUD b ON a.YEAR = b.YEAR AND a.MONTH = b.MONTH AND a.PANEL_PRG = b.PANEL_PRG AND a.CANALE < b.CANALE
JOIN SZ sa ON sa.YEAR = a.YEAR AND sa.MONTH = a.MONTH AND sa.CANALE = a.CANALE
JOIN SZ sb ON sb.YEAR = b.YEAR AND sb.MONTH = b.MONTH AND sb.CANALE = b.CANALE
GROUP BY a.YEAR, a.MONTH, a.CANALE, b.CANALE
""", """AUD AS (SELECT DISTINCT YEAR, MONTH, CANALE, PANEL_PRG FROM EM
        WHERE CANALE IS NOT NULL AND PANEL_PRG IS NOT NULL AND DURATA_LIVE > 0),
SZ AS (SELECT YEAR, MONTH, CANALE, count(*) AS N FROM AUD GROUP BY ALL)""")
