"""Panel analytics: person day ranges, tenure gaps, membership spells, daily universe, file layouts.

Per-person work (ranges, spells) groups by person, whose rows are bounded
by the days of the span; the day and month lists are generated per person
with ``sequence`` and never pass through the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelview.functions.days import days_between, months_between_days, parse_day
from panelview.functions.measures import parse_weight
from panelview.plans.loaders import LOAD_PANEL_SQL

PERSON = ["PANEL", "PRG"]


def person_ranges(panel: DataFrame) -> DataFrame:
    """Earliest and latest day of each person (both keys not null), compared as dates."""
    return (
        panel.where(F.col("PANEL").isNotNull() & F.col("PRG").isNotNull())
        .groupBy(*PERSON)
        .agg(F.min(parse_day("DATA")).alias("FIRST"), F.max(parse_day("DATA")).alias("LAST"))
    )


def panel_weight_drift(panel: DataFrame, tolerance: str = "0.2") -> DataFrame:
    """Each person's weight per day next to that of their day before, and whether it jumped beyond a tolerance.

    A person's weight on a day is the largest readable one; days without any
    are passed over. ``tolerance`` is a share of the earlier weight, written
    as a decimal, and compared in decimals: a change of exactly that share is
    no jump.
    """
    weights = panel.where(F.col("PANEL").isNotNull() & F.col("PRG").isNotNull()).groupBy(*PERSON, "DATA").agg(
        F.max(parse_weight("FAT_EXP")).alias("WEIGHT")
    ).where(F.col("WEIGHT").isNotNull())
    order = Window.partitionBy(*PERSON).orderBy("DATA")
    paired = weights.withColumns({"PREV_DATA": F.lag("DATA").over(order), "PREV_WEIGHT": F.lag("WEIGHT").over(order)})
    now, before = (F.col(c).try_cast("decimal(25,8)") for c in ("WEIGHT", "PREV_WEIGHT"))
    jump = F.abs(now - before) > F.abs(before) * F.lit(Decimal(tolerance))
    return paired.select(
        *PERSON, "DATA", "WEIGHT", "PREV_DATA", "PREV_WEIGHT",
        F.when(F.col("PREV_WEIGHT") != 0, (F.col("WEIGHT") - F.col("PREV_WEIGHT")) / F.col("PREV_WEIGHT")).alias("CHANGE"),
        F.coalesce(jump, F.lit(False)).alias("JUMP"),
    )


def expand_days(panel: DataFrame) -> DataFrame:
    """One row per person and calendar day from their first to their last panel day."""
    days = person_ranges(panel).select(*PERSON, F.explode(days_between("FIRST", "LAST")).alias("D"))
    return days.select(*PERSON, F.date_format("D", "yyyyMMdd").alias("DAY"))


def expand_months(panel: DataFrame) -> DataFrame:
    """One row per person and calendar month their first-to-last day range touches."""
    months = person_ranges(panel).select(*PERSON, F.explode(months_between_days("FIRST", "LAST")).alias("M"))
    return months.select(*PERSON, F.year("M").alias("YEAR"), F.month("M").alias("MONTH"))


def panel_missing_days(panel: DataFrame) -> DataFrame:
    """Days inside a person's tenure on which the panel has no row for them."""
    present = panel.select(*PERSON, F.col("DATA").alias("DAY"))
    return expand_days(panel).join(present, [*PERSON, "DAY"], "left_anti")


def panel_membership_spells(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with a panel row, per individual (type I).

    Consecutive days keep a constant difference between the day and its rank
    among the person's days, which labels each run without a self-join.
    """
    days = (
        panel.where((F.col("TIPO") == "I") & F.col("PANEL").isNotNull() & F.col("PRG").isNotNull())
        .select(*PERSON, parse_day("DATA").alias("D"))
        .where(F.col("D").isNotNull())
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*PERSON).orderBy("D"))
    runs = days.select(*PERSON, "D", F.date_sub("D", rank).alias("RUN"))
    return runs.groupBy(*PERSON, "RUN").agg(
        F.min("D").alias("FIRST_DAY"), F.max("D").alias("LAST_DAY"), F.count(F.lit(1)).cast("int").alias("DAYS")
    ).drop("RUN")


def panel_tenure_survival(panel: DataFrame, margin: int = 7) -> DataFrame:
    """Share of individuals still in the panel after each number of days, members who have not left allowed for.

    Whoever was last seen within ``margin`` days of the panel's end has not left yet.
    Those present within ``margin`` days of its start joined at an unknown time before and
    form a curve of their own (``FROM_START``). Persons are counted per tenure first, so the
    running steps see one row per curve and number of days.
    """
    people = person_ranges(panel.where(F.col("TIPO") == "I"))
    span = people.agg(F.min("FIRST").alias("start"), F.max("LAST").alias("end")).first()
    tenures = people.groupBy(
        (F.col("FIRST") <= F.date_add(F.lit(span["start"]), margin)).alias("FROM_START"),
        (F.datediff("LAST", "FIRST") + 1).alias("TENURE_DAYS"),
    ).agg(
        F.count_if(F.col("LAST") < F.date_sub(F.lit(span["end"]), margin)).alias("LEAVERS"),
        F.count_if(F.col("LAST") >= F.date_sub(F.lit(span["end"]), margin)).alias("UNFINISHED"),
    )
    curve = Window.partitionBy("FROM_START")
    longest_first = curve.orderBy(F.col("TENURE_DAYS").desc())
    at_risk = tenures.withColumn("AT_RISK", F.sum(F.col("LEAVERS") + F.col("UNFINISHED")).over(longest_first))
    staying = F.product(1 - F.col("LEAVERS") / F.col("AT_RISK")).over(curve.orderBy("TENURE_DAYS"))
    return at_risk.select("FROM_START", "TENURE_DAYS", "AT_RISK", "LEAVERS", "UNFINISHED", staying.alias("STAYING"))


def panel_daily_universe(panel: DataFrame) -> DataFrame:
    """Per day and person type: distinct persons and the sum of their day weights."""
    persons = (
        panel.where(F.col("PANEL").isNotNull() & F.col("PRG").isNotNull())
        .groupBy("DATA", "TIPO", *PERSON)
        .agg(F.max(parse_weight("FAT_EXP")).alias("W"))
    )
    return persons.groupBy("DATA", "TIPO").agg(
        F.count(F.lit(1)).alias("PERSONS"), F.sum("W").alias("WEIGHT_SUM")
    )


def panel_file_layouts(panel_feed: DataFrame) -> DataFrame:
    """Per landed panel file: its month, rows and which header spellings it used."""
    def filled(c: str):
        return F.max(F.col(c).isNotNull().cast("int")) == 1

    agg = panel_feed.groupBy("src_file").agg(
        F.max("year").alias("YEAR"),
        F.max("month").alias("MONTH"),
        F.count(F.lit(1)).alias("ROWS"),
        filled("fat_dot_exp").alias("_fd"), filled("fat_exp").alias("_f"),
        filled("cse3_dot_0").alias("_cd"), filled("cse30").alias("_c"),
        (filled("eta12") | filled("eta23")).alias("_old"), (filled("eta11") | filled("eta22")).alias("_new"),
    )
    return agg.select(
        "src_file", "YEAR", "MONTH", "ROWS",
        F.when(F.col("_fd"), "FAT.EXP").when(F.col("_f"), "FAT_EXP").alias("WEIGHT_HEADER"),
        F.when(F.col("_cd"), "CSE3.0").when(F.col("_c"), "CSE30").alias("CSE_HEADER"),
        F.when(F.col("_old"), "old").when(F.col("_new"), "new").alias("AGE_HEADERS"),
    )


# Reference statements (DuckDB) over the whole span, person types I and G.
_RANGES = f"""P AS ({LOAD_PANEL_SQL}),
R AS (SELECT PANEL, PRG, min(strptime(DATA, '%Y%m%d')::DATE) AS F, max(strptime(DATA, '%Y%m%d')::DATE) AS L
      FROM P WHERE PANEL IS NOT NULL AND PRG IS NOT NULL GROUP BY PANEL, PRG),
XD AS (SELECT PANEL, PRG, strftime(unnest(generate_series(F, L, INTERVAL 1 DAY)), '%Y%m%d') AS DAY FROM R)"""

EXPAND_DAYS_SQL = f"WITH {_RANGES}\nSELECT PANEL, PRG, DAY FROM XD"

EXPAND_MONTHS_SQL = f"""WITH {_RANGES}
SELECT PANEL, PRG, CAST(year(M) AS INTEGER) AS YEAR, CAST(month(M) AS INTEGER) AS MONTH
FROM (SELECT PANEL, PRG, unnest(generate_series(date_trunc('month', F), date_trunc('month', L), INTERVAL 1 MONTH))
             AS M FROM R)
"""

PANEL_WEIGHT_DRIFT_SQL = f"""WITH P AS ({LOAD_PANEL_SQL}),
W AS (SELECT PANEL, PRG, DATA, max(TRY_CAST(FAT_EXP AS DOUBLE)) AS WEIGHT FROM P
      WHERE PANEL IS NOT NULL AND PRG IS NOT NULL GROUP BY ALL HAVING WEIGHT IS NOT NULL),
L AS (SELECT *, lag(DATA) OVER w AS PREV_DATA, lag(WEIGHT) OVER w AS PREV_WEIGHT
      FROM W WINDOW w AS (PARTITION BY PANEL, PRG ORDER BY DATA))
SELECT *, CASE WHEN PREV_WEIGHT <> 0 THEN (WEIGHT - PREV_WEIGHT) / PREV_WEIGHT END AS CHANGE,
       coalesce(abs(CAST(WEIGHT AS DECIMAL(18,6)) - CAST(PREV_WEIGHT AS DECIMAL(18,6))) * 5
                > abs(CAST(PREV_WEIGHT AS DECIMAL(18,6))), false) AS JUMP
FROM L
"""

PANEL_MISSING_DAYS_SQL = f"""WITH {_RANGES}
SELECT X.PANEL, X.PRG, X.DAY FROM XD X
WHERE NOT EXISTS (SELECT 1 FROM P WHERE P.PANEL = X.PANEL AND P.PRG = X.PRG AND P.DATA = X.DAY)
"""

PANEL_MEMBERSHIP_SPELLS_SQL = f"""WITH P AS ({LOAD_PANEL_SQL}),
D AS (SELECT DISTINCT PANEL, PRG, strptime(DATA, '%Y%m%d')::DATE AS D FROM P
      WHERE TIPO = 'I' AND PANEL IS NOT NULL AND PRG IS NOT NULL),
K AS (SELECT *, D - CAST(row_number() OVER (PARTITION BY PANEL, PRG ORDER BY D) AS INTEGER) AS RUN FROM D)
SELECT PANEL, PRG, min(D) AS FIRST_DAY, max(D) AS LAST_DAY, CAST(count(*) AS INTEGER) AS DAYS
FROM K GROUP BY PANEL, PRG, RUN
"""

PANEL_TENURE_SURVIVAL_SQL = f"""WITH P AS (SELECT * FROM ({LOAD_PANEL_SQL}) WHERE TIPO = 'I' AND PANEL IS NOT NULL AND PRG IS NOT NULL),
R AS (SELECT PANEL, PRG, min(strptime(DATA, '%Y%m%d')::DATE) AS F, max(strptime(DATA, '%Y%m%d')::DATE) AS L FROM P GROUP BY ALL),
T AS (SELECT F <= (SELECT min(F) FROM R) + 7 AS FROM_START, CAST(L - F + 1 AS INTEGER) AS TENURE_DAYS,
             L < (SELECT max(L) FROM R) - 7 AS GONE FROM R),
N AS (SELECT FROM_START, TENURE_DAYS, count(*) FILTER (GONE) AS LEAVERS, count(*) FILTER (NOT GONE) AS UNFINISHED FROM T GROUP BY ALL),
K AS (SELECT *, (SELECT count(*) FROM T WHERE T.FROM_START = N.FROM_START AND T.TENURE_DAYS >= N.TENURE_DAYS) AS AT_RISK FROM N)
SELECT FROM_START, TENURE_DAYS, AT_RISK, LEAVERS, UNFINISHED,
       product(1 - LEAVERS / AT_RISK) OVER (PARTITION BY FROM_START ORDER BY TENURE_DAYS) AS STAYING
FROM K
"""

PANEL_DAILY_UNIVERSE_SQL = f"""WITH P AS ({LOAD_PANEL_SQL})
SELECT DATA, TIPO, count(*) AS PERSONS, sum(W) AS WEIGHT_SUM
FROM (SELECT DATA, TIPO, PANEL, PRG, max(TRY_CAST(FAT_EXP AS DOUBLE)) AS W FROM P
      WHERE PANEL IS NOT NULL AND PRG IS NOT NULL GROUP BY ALL)
GROUP BY DATA, TIPO
"""

PANEL_FILE_LAYOUTS_SQL = """
SELECT src_file, max(year) AS YEAR, max(month) AS MONTH, count(*) AS ROWS,
       CASE WHEN count(fat_dot_exp) > 0 THEN 'FAT.EXP' WHEN count(fat_exp) > 0 THEN 'FAT_EXP' END AS WEIGHT_HEADER,
       CASE WHEN count(cse3_dot_0) > 0 THEN 'CSE3.0' WHEN count(cse30) > 0 THEN 'CSE30' END AS CSE_HEADER,
       CASE WHEN count(eta12) + count(eta23) > 0 THEN 'old' WHEN count(eta11) + count(eta22) > 0 THEN 'new' END
         AS AGE_HEADERS
FROM panel_days GROUP BY src_file
"""
