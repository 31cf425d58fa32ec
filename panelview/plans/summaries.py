"""Stored summaries of who watched a channel on a day, which answer reach questions without the viewing.

A summary is a theta sketch of the persons: it has a fixed largest size,
summaries of several days or channels unite into one, and two of them tell how
many persons they share. Uniting a person twice changes nothing. So viewing
that lands late is added by summarising it alone, and earlier summaries stay
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelview.functions.days import month_of, year_of
from panelview.plans.enrichment import ENRICHED_WITH_SQL
from panelview.plans.stores import RUN_DONE, CommitLog, new_run_id

# A summary keeps at most 2^14 hashes of 8 bytes, for a standard error of 0.8 %; smaller audiences are counted exactly.
LOG_SIZE = 14
SUMMARY_SCHEMA = "DATA string, CANALE string, SUMMARY binary"


def day_summaries(enriched: DataFrame) -> DataFrame:
    """One summary per day and channel of the persons who watched it at least a minute."""
    viewers = enriched.where(F.col("CANALE").isNotNull() & F.col("PANEL_PRG").isNotNull() & (F.col("DURATA_LIVE") > 0))
    return viewers.groupBy("DATA", "CANALE").agg(F.theta_sketch_agg("PANEL_PRG", LOG_SIZE).alias("SUMMARY"))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """All stored summaries; a day to which viewing was added later has several per channel."""
    runs = CommitLog(spark, table).read().where(F.col("kind") == RUN_DONE).select("path").collect()
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*[r["path"] for r in runs]) if runs else spark.createDataFrame([], SUMMARY_SCHEMA)


def store_summaries(spark: SparkSession, table: str, enriched: DataFrame) -> None:
    """Summarise viewing and add the result to the store; it counts once the whole of it is written."""
    run = new_run_id()
    path = f"{table}/summaries/{run}"
    day_summaries(enriched).sortWithinPartitions("DATA").write.parquet(path)
    if not spark.read.schema(SUMMARY_SCHEMA).parquet(path).isEmpty():
        CommitLog(spark, table).append([(run, "summaries", None, None, RUN_DONE, path)])


def store_new_days(spark: SparkSession, table: str, enriched: DataFrame) -> None:
    """Summarise the days that the store does not have yet."""
    # At most as many values as the feeds' span has days.
    known = [r["DATA"] for r in read_summaries(spark, table).select("DATA").distinct().collect()]
    store_summaries(spark, table, enriched.where(~F.col("DATA").isin(known)) if known else enriched)


def united(summaries: DataFrame, *by: str) -> DataFrame:
    """One summary for each value of ``by``, of everybody whom its days and channels reached."""
    return summaries.groupBy(*by).agg(F.theta_union_agg("SUMMARY", LOG_SIZE).alias("SUMMARY"))


def persons(summary: str) -> Column:
    """How many distinct persons a summary stands for."""
    return F.theta_sketch_estimate(summary).cast("double")


def quarterly_reach(summaries: DataFrame) -> DataFrame:
    """Persons each channel reached in a calendar quarter, and those of them it had also reached in the one before."""
    quarter = {"YEAR": year_of("DATA"), "QUARTER": F.ceil(month_of("DATA") / 3).cast("int")}
    quarters = united(summaries.withColumns(quarter), "YEAR", "QUARTER", "CANALE").withColumn("_q", F.expr("YEAR * 4 + QUARTER"))
    order = Window.partitionBy("CANALE").orderBy("_q")
    adjoining = F.lag("_q").over(order) == F.col("_q") - 1
    paired = quarters.withColumn("_before", F.when(adjoining, F.lag("SUMMARY").over(order)))
    shared = F.theta_sketch_estimate(F.theta_intersection("SUMMARY", "_before")).cast("double")
    return paired.select("YEAR", "QUARTER", "CANALE", persons("SUMMARY").alias("REACH"),
                         F.when(F.col("_before").isNull(), 0.0).otherwise(shared).alias("RETURNING"))


# Reference statement (DuckDB) with exact numbers, and the persons reached in either quarter, which bound the error.
EXACT_QUARTERLY_REACH_SQL = f"""
WITH {ENRICHED_WITH_SQL},
V AS (SELECT DISTINCT CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR, (CAST(substr(DATA, 5, 2) AS INTEGER) + 2) // 3 AS QUARTER,
             CANALE, PANEL_PRG, YEAR * 4 + QUARTER AS Q FROM E WHERE CANALE IS NOT NULL AND DURATA_LIVE > 0),
R AS (SELECT V.YEAR, V.QUARTER, V.Q, V.CANALE, count(*) AS REACH, count(B.Q) AS RETURNING
      FROM V LEFT JOIN V B ON B.CANALE = V.CANALE AND B.PANEL_PRG = V.PANEL_PRG AND B.Q = V.Q - 1 GROUP BY ALL)
SELECT R.YEAR, R.QUARTER, R.CANALE, R.REACH, R.RETURNING, R.REACH + coalesce(B.REACH, 0) - R.RETURNING AS EITHER
FROM R LEFT JOIN R B ON B.CANALE = R.CANALE AND B.Q = R.Q - 1
"""
