"""The meter trial beside the regular feed, minute by minute.

Minutes are never listed. Each feed becomes stretches of viewing that do not
overlap, per person-day and channel and once more for any channel, and the
minutes that two feeds share are lengths of overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelview.functions.clocks import broadcast_start, parse_minutes, wall_minutes
from panelview.functions.days import month_of, year_of
from panelview.plans.enrichment import PERSON_DAY, minutes_sql, start_sql
from panelview.plans.loaders import LOAD_CODED_STATEMENTS_SQL


def watched_stretches(statements: DataFrame) -> DataFrame:
    """(DATA, PANEL, PRG, CODE, FROM, TO): minutes watched, each once per channel code; a null CODE stands for any channel."""
    known = F.col("PANEL").isNotNull() & F.col("PRG").isNotNull() & F.col("EMITTENTE").isNotNull()
    start = wall_minutes(broadcast_start("DATA", "ORAI_LIVE")).cast("bigint")
    lines = statements.where(known).select(
        *PERSON_DAY, "EMITTENTE", start.alias("FROM"), (start + parse_minutes("DURATA_LIVE")).alias("TO")
    ).where("FROM < TO").distinct()
    lines = lines.select(*PERSON_DAY, F.explode(F.array("EMITTENTE", F.lit(None))).alias("CODE"), "FROM", "TO")
    earlier = Window.partitionBy(*PERSON_DAY, "CODE").orderBy("FROM", "TO").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("FROM", F.greatest("FROM", F.max("TO").over(earlier))).where("FROM < TO")


def meter_trial_comparison(regular: DataFrame, trial: DataFrame) -> DataFrame:
    """Minutes per month for each pair of what the regular feed and the trial record at the same time.

    Both inputs are loaded statements. A null code means that the person watches nothing in that feed.
    """
    feeds = {
        name: watched_stretches(statements).withColumnsRenamed({"CODE": f"{name}_CODE", "FROM": f"{name}_FROM", "TO": f"{name}_TO"})
        for name, statements in (("REGULAR", regular), ("TRIAL", trial))
    }
    shared = F.least("REGULAR_TO", "TRIAL_TO") - F.greatest("REGULAR_FROM", "TRIAL_FROM")
    one_sided = F.col("REGULAR_CODE").isNull() | F.col("TRIAL_CODE").isNull()
    both = feeds["REGULAR"].join(feeds["TRIAL"], PERSON_DAY).where(
        (shared > 0) & F.coalesce("REGULAR_CODE", "TRIAL_CODE").isNotNull()
    )
    # Minutes on a code against nothing are all its minutes less those with any channel in the other feed.
    counted = both.select("DATA", "REGULAR_CODE", "TRIAL_CODE", F.when(one_sided, -shared).otherwise(shared).alias("MINUTES"))
    for name, stretches in feeds.items():
        length = (F.col(f"{name}_TO") - F.col(f"{name}_FROM")).alias("MINUTES")
        codes = [F.col(c) if c.startswith(name) else F.lit(None).cast("string").alias(c) for c in ("REGULAR_CODE", "TRIAL_CODE")]
        counted = counted.unionAll(stretches.where(F.col(f"{name}_CODE").isNotNull()).select("DATA", *codes, length))
    months = counted.groupBy(year_of("DATA").alias("YEAR"), month_of("DATA").alias("MONTH"), "REGULAR_CODE", "TRIAL_CODE")
    return months.agg(F.sum("MINUTES").alias("MINUTES")).where("MINUTES > 0")


# Reference statement (DuckDB), which lists every minute.
def _minutes_sql(table: str) -> str:
    lines = LOAD_CODED_STATEMENTS_SQL.replace("viewing_statements", table).replace("201810", "202207").replace("20181001", "20220701")
    return f"""(SELECT DISTINCT DATA, PANEL, PRG, EMITTENTE AS CODE, unnest(range(T, T + N)) AS M FROM (
  SELECT *, CAST(epoch({start_sql('DATA', 'ORAI_LIVE')}) AS BIGINT) // 60 AS T, {minutes_sql('DURATA_LIVE')} AS N FROM ({lines}))
  WHERE PANEL IS NOT NULL AND PRG IS NOT NULL AND EMITTENTE IS NOT NULL AND T IS NOT NULL AND N > 0)"""


METER_TRIAL_COMPARISON_SQL = f"""
SELECT CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR, CAST(substr(DATA, 5, 2) AS INTEGER) AS MONTH,
       R.CODE AS REGULAR_CODE, T.CODE AS TRIAL_CODE, count(*) AS MINUTES
FROM {_minutes_sql('viewing_statements')} R FULL JOIN {_minutes_sql('trial_statements')} T USING (DATA, PANEL, PRG, M)
GROUP BY ALL
"""
