"""Viewing that enrichment loses because the panel lacks the person on that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelview.functions.days import parse_day
from panelview.plans.enrichment import ENRICHED_COLUMNS, ENRICHED_WITH_SQL, enrich_viewing
from panelview.plans.loaders import LOAD_PANEL_SQL, LOAD_STATEMENTS_SQL


def stand_in_panel(panel: DataFrame, most_days: int = 7) -> DataFrame:
    """Panel rows for the days on which a person has none, taken from their latest day before.

    A row stands in for at most ``most_days`` days after its own, which ``PANEL_DATA`` keeps.
    None of the rows is for a day that the panel has.
    """
    rows = panel.where(F.col("PANEL").isNotNull() & F.col("PRG").isNotNull()).withColumn("_day", F.unix_date(parse_day("DATA")))
    soon = Window.partitionBy("PANEL", "PRG").orderBy("_day").rangeBetween(1, most_days)
    gaps = rows.withColumn("_last", F.coalesce(F.min("_day").over(soon) - 1, F.col("_day") + most_days)).where("_last > _day")
    filled = gaps.withColumn("_missing", F.explode(F.sequence(F.col("_day") + 1, F.col("_last"))))
    missing = F.date_format(F.date_from_unix_date("_missing"), "yyyyMMdd")
    return filled.select(*[missing.alias(c) if c == "DATA" else c for c in panel.columns], F.col("DATA").alias("PANEL_DATA"))


def recover_lost_viewing(panel: DataFrame, statements: DataFrame, channels: DataFrame, mapping: DataFrame,
                         most_days: int = 7) -> DataFrame:
    """Enriched rows of statements without a panel row of their day, with the person's row of up to ``most_days`` before.

    No row is also in ``enrich_viewing``, so the two can be added up.
    """
    return enrich_viewing(stand_in_panel(panel, most_days), statements, channels, mapping, carry=("PANEL_DATA",))


# Reference statement (DuckDB): lost statements first, then each one's latest panel day.
RECOVER_LOST_VIEWING_SQL = "WITH " + (
    ENRICHED_WITH_SQL
    .replace(f"P AS ({LOAD_PANEL_SQL}),\nS AS ({LOAD_STATEMENTS_SQL}),", f"""P0 AS ({LOAD_PANEL_SQL}),
S AS ({LOAD_STATEMENTS_SQL}),
L AS (SELECT DISTINCT DATA, PANEL, PRG FROM S ANTI JOIN P0 USING (DATA, PANEL, PRG)),
B AS (SELECT L.DATA, L.PANEL, L.PRG, max(P0.DATA) AS PANEL_DATA FROM L JOIN P0 USING (PANEL, PRG)
      WHERE P0.DATA < L.DATA GROUP BY ALL),
P AS (SELECT B.DATA, B.PANEL_DATA, P0.* EXCLUDE (DATA) FROM B JOIN P0
      ON P0.PANEL = B.PANEL AND P0.PRG = B.PRG AND P0.DATA = B.PANEL_DATA
      WHERE date_diff('day', strptime(B.PANEL_DATA, '%Y%m%d'), strptime(B.DATA, '%Y%m%d')) <= 7),""")
    .replace("SELECT P.DATA, P.PANEL,", "SELECT P.PANEL_DATA, P.DATA, P.PANEL,")
    .replace("SELECT DATA, PANEL || PRG AS PANEL_PRG,", "SELECT PANEL_DATA, DATA, PANEL || PRG AS PANEL_PRG,")
) + f"""
SELECT {', '.join(ENRICHED_COLUMNS)}, PANEL_DATA FROM E
"""
