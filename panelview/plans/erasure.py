"""Erase the viewing of households that left the panel long ago from a stored table.

Months that lose rows are written anew and take the place of the old ones in one
commit, together with the log of what was removed. A run that stops before it
leaves table and log as they were. The old folders stay until the owner of the
store removes them, which completes the erasure; ``replaced_folders`` names them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelview.operators.joins import small_side
from panelview.plans.enrichment import ENRICHED_SCHEMA, ENRICHED_WITH_SQL
from panelview.plans.stores import (
    MONTH_DONE,
    RUN_DONE,
    CommitLog,
    new_run_id,
    read_monthly_table,
    scope_of,
    spread_rows,
)
from panelview.sources.layouts import FEED_END

# Enriched viewing with the household, as the key of person texts can be equal for two households.
STORED_SCHEMA = StructType([StructField("PANEL", StringType()), *ENRICHED_SCHEMA.fields])
ERASED_COLUMNS = "YEAR int, MONTH int, ROWS_ERASED bigint, HOUSEHOLDS bigint, ROWS_LEFT bigint"


def keeping_start(run_day: dt.date, months_kept: int) -> Column:
    """The date from which on a household must have been in the panel for its viewing to be kept."""
    return F.add_months(F.lit(run_day), -months_kept)


def departed_households(panel: DataFrame, run_day: dt.date = FEED_END, months_kept: int = 24) -> DataFrame:
    """Households (PANEL) whose last panel day is earlier than the run day less the keeping period."""
    last = panel.where(F.col("PANEL").isNotNull()).groupBy("PANEL").agg(F.max("DATA").alias("LAST"))
    return last.where(F.col("LAST") < F.date_format(keeping_start(run_day, months_kept), "yyyyMMdd")).select("PANEL")


def read_erasures(spark: SparkSession, table: str, scope: str) -> DataFrame:
    """The stored log of the erasures of one ``scope``: rows removed and left per month that lost any."""
    done = CommitLog(spark, table).read().where((F.col("kind") == RUN_DONE) & (F.col("scope") == scope))
    paths = [r["path"] for r in done.select("path").collect()]
    return spark.read.schema(ERASED_COLUMNS).parquet(*paths) if paths else spark.createDataFrame([], ERASED_COLUMNS)


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Month folders of the store that later commits have replaced."""
    log = CommitLog(spark, table)
    current = {path for _, _, path in log.current()}
    written = log.read().where((F.col("kind") == MONTH_DONE) & F.col("path").isNotNull()).select("path").distinct()
    return sorted(r["path"] for r in written.collect() if r["path"] not in current)


def erase_departed(spark: SparkSession, table: str, panel: DataFrame, run_day: dt.date = FEED_END,
                   months_kept: int = 24) -> DataFrame:
    """Remove all viewing of departed households from the stored table and return the log for this run day and period.

    ``table`` is stored by month with ``STORED_SCHEMA``. Only months that can hold such viewing are read.
    """
    scope, run = scope_of("erased", run_day, months_kept), new_run_id()
    folder = f"{table}/erasures/{run}"
    departed = small_side(departed_households(panel, run_day, months_kept).withColumn("_gone", F.lit(True)))
    last_month = F.date_format(F.last_day(keeping_start(run_day, months_kept)), "yyyyMMdd")
    stored = read_monthly_table(spark, table, STORED_SCHEMA).where(F.col("DATA") <= last_month)

    gone = F.col("_gone").isNotNull()
    counts = stored.join(departed, "PANEL", "left").groupBy("YEAR", "MONTH").agg(
        F.count_if(gone).alias("ROWS_ERASED"), F.countDistinct(F.when(gone, F.col("PANEL"))).alias("HOUSEHOLDS"),
        F.count_if(~gone).alias("ROWS_LEFT"),
    )
    counts.where("ROWS_ERASED > 0").coalesce(1).write.parquet(f"{folder}/log")
    months = spark.read.schema(ERASED_COLUMNS).parquet(f"{folder}/log").collect()
    if months:
        touched = (F.col("YEAR") * 100 + F.col("MONTH")).isin([m["YEAR"] * 100 + m["MONTH"] for m in months])
        kept = stored.where(touched).join(departed, "PANEL", "left_anti")
        spread_rows(kept).write.partitionBy("YEAR", "MONTH").parquet(f"{folder}/rows")
        commits = [(run, scope, m["YEAR"], m["MONTH"], MONTH_DONE,
                    f"{folder}/rows/YEAR={m['YEAR']}/MONTH={m['MONTH']}" if m["ROWS_LEFT"] else None) for m in months]
        CommitLog(spark, table).append([*commits, (run, scope, None, None, RUN_DONE, f"{folder}/log")])
    return read_erasures(spark, table, scope)


# Reference statement (DuckDB): the log of the first run with the default run day and period.
ERASE_DEPARTED_HOUSEHOLDS_SQL = f"""
WITH {ENRICHED_WITH_SQL},
D AS (SELECT PANEL FROM P GROUP BY PANEL HAVING max(DATA) < '20201231')
SELECT CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR, CAST(substr(DATA, 5, 2) AS INTEGER) AS MONTH,
       count(D.PANEL) AS ROWS_ERASED, count(DISTINCT D.PANEL) AS HOUSEHOLDS, count(*) - count(D.PANEL) AS ROWS_LEFT
FROM E LEFT JOIN D USING (PANEL) GROUP BY ALL HAVING ROWS_ERASED > 0
"""
