"""Feed quality: line validation, repeated and late deliveries, lookup gaps, registry layout issues.

Checks work on distinct landed lines (``src_file``, ``line_no``): repeated
copies of a line are identical, so one copy stands for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelview.functions.clocks import wall_minutes
from panelview.functions.days import day_in_range, is_real_day, parse_day, utc_date
from panelview.functions.measures import parse_weight
from panelview.operators.filters import in_file_months
from panelview.plans.enrichment import REAL_DAY_SQL, minutes_sql, start_sql
from panelview.plans.loaders import LOAD_PANEL_SQL, LOAD_STATEMENTS_SQL, REGISTRY_LINES_PARSED_SQL
from panelview.session import shared_folder
from panelview.sources.layouts import DEFAULT_PERSON_TYPES, FEED_END, FEED_START, STATEMENT_TYPES

LINE = ["src_file", "line_no"]
PERSON_DAY = ["data", "panel", "prg"]


def first_reason(*checks: tuple[str, object]):
    """The label of the first check that holds, else null."""
    expr = None
    for label, cond in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def distinct_lines(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(LINE)


def distinct_lines_by_person_day(feed: DataFrame) -> DataFrame:
    """Distinct lines, with those of a person-day in one task.

    Copies of a line have the same person-day, so one shuffle and one sort serve both
    the removal of copies and whatever is done with person-days after it.
    """
    along = Window.partitionBy(*PERSON_DAY).orderBy(*LINE)
    before = {f"_{c}": F.lag(c).over(along) for c in LINE}
    copy = F.col("_src_file").eqNullSafe(F.col("src_file")) & F.col("_line_no").eqNullSafe(F.col("line_no"))
    return feed.repartition(*PERSON_DAY).withColumns(before).where(~copy).drop(*before)


def statement_checks(statement_feed: DataFrame, panel: DataFrame, start: dt.date = FEED_START,
                     end: dt.date = FEED_END, types: Sequence[str] = DEFAULT_PERSON_TYPES) -> DataFrame:
    """Every distinct statement line with the first reason the enrichment would drop it (null: kept).

    ``panel`` is the loaded panel of the same range; only its distinct
    person-days meet the lines, so repeated panel rows cannot multiply lines.
    """
    lines = distinct_lines_by_person_day(statement_feed)
    person_days = panel.select(F.col("DATA").alias("data"), F.col("PANEL").alias("panel"), F.col("PRG").alias("prg"))
    person_days = person_days.distinct().withColumn("_in_panel", F.lit(True)).hint("merge")
    checked = lines.join(person_days, PERSON_DAY, "left")
    reason = first_reason(
        ("outside_range", ~in_file_months(start, end)),
        ("bad_day", ~F.coalesce(day_in_range("data", start, end), F.lit(False))),
        ("person_type", ~F.coalesce(F.col("tipo").isin(list(types)), F.lit(False))),
        ("statement_type", ~F.coalesce(F.col("tipo_stm").isin(list(STATEMENT_TYPES)), F.lit(False))),
        ("no_duration", F.col("durata_live").isNull()),
        ("no_panel", F.col("_in_panel").isNull()),
    )
    return checked.select(*statement_feed.columns, reason.alias("DROP_REASON"))


def panel_checks(panel_feed: DataFrame) -> DataFrame:
    """Every distinct panel line with its first issue: bad day, person type, weight or a repeated person-day.

    A person-day is repeated when a line of it has a neighbour in the order of
    files and lines, which takes no more than the sort that also removes copies.
    """
    lines = distinct_lines_by_person_day(panel_feed)
    weight = F.coalesce("fat_exp", "fat_dot_exp")
    along = Window.partitionBy(*PERSON_DAY).orderBy(*LINE)
    neighbour = F.coalesce(F.lag("line_no").over(along), F.lead("line_no").over(along))
    whole = F.col("data").isNotNull() & F.col("panel").isNotNull() & F.col("prg").isNotNull()
    flagged = lines.withColumn("_repeated", whole & neighbour.isNotNull())
    issue = first_reason(
        ("bad_day", ~is_real_day("data")),
        ("person_type", ~F.coalesce(F.col("tipo").isin(list(DEFAULT_PERSON_TYPES)), F.lit(False))),
        ("bad_weight", parse_weight(weight).isNull()),
        ("repeated_person_day", F.col("_repeated")),
    )
    return flagged.select(*panel_feed.columns, issue.alias("ISSUE"))


def duplicate_statements(statement_feed: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Groups of statement rows equal in every data column, with their row and distinct-line counts.

    Rows are shuffled once, by person-day, which those of a group share. One sort
    then finds the rows that have an equal one, and only they are counted.
    """
    alike = F.count(F.lit(1)).over(Window.partitionBy(*data_columns))
    repeated = statement_feed.select(*data_columns, *LINE).repartition(*PERSON_DAY).withColumn("_alike", alike).where(F.col("_alike") > 1)
    return repeated.groupBy(*data_columns).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("src_file", "line_no").alias("LINES"),
    )


def late_statements(statement_feed: DataFrame) -> DataFrame:
    """Distinct lines whose broadcast day lies outside their file's month, with days from day to landing."""
    lines = distinct_lines(statement_feed.select(*LINE, "data", "year", "month", "delivered_at"))
    day = parse_day("data")
    file_month = F.make_date("year", "month", F.lit(1))
    return lines.where(day.isNotNull() & (F.trunc(day, "MM") != file_month)).select(
        *LINE,
        day.alias("DAY"),
        file_month.alias("FILE_MONTH"),
        F.datediff(utc_date("delivered_at"), day).alias("DAYS_LATE"),
    )


def delivery_lag_daily(panel_feed: DataFrame, statement_feed: DataFrame) -> DataFrame:
    """Per feed and broadcast day: rows and the first and last landing times."""
    rows = panel_feed.select(F.lit("panel").alias("FEED"), "data", "delivered_at").unionByName(
        statement_feed.select(F.lit("statements").alias("FEED"), "data", "delivered_at")
    )
    return rows.where(is_real_day("data")).groupBy("FEED", F.col("data").alias("DATA")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min("delivered_at").alias("FIRST_DELIVERED"),
        F.max("delivered_at").alias("LAST_DELIVERED"),
    )


def class_lookup_gaps(statements: DataFrame) -> DataFrame:
    """Per day, class kind and code: statements whose code the day's lookup does not describe."""
    gaps = statements.select(
        "DATA",
        F.explode(F.array(
            F.when(F.col("CLASSIFICAZIONE_DEVICE").isNotNull() & F.col("DESCRIZIONE_CLASSIFICAZIONE_DEVICE").isNull(),
                   F.struct(F.lit("device").alias("KIND"), F.col("CLASSIFICAZIONE_DEVICE").alias("CODE"))),
            F.when(F.col("CLASSIFICAZIONE_ASCOLTO").isNotNull()
                   & F.col("DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO").isNull(),
                   F.struct(F.lit("viewing").alias("KIND"), F.col("CLASSIFICAZIONE_ASCOLTO").alias("CODE"))),
        )).alias("G"),
    ).where(F.col("G").isNotNull())
    return gaps.groupBy("DATA", F.col("G.KIND").alias("KIND"), F.col("G.CODE").alias("CODE")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )


def registry_line_issues(registry_lines: DataFrame, width: int = 104) -> DataFrame:
    """Registry lines that break the fixed-width layout, with the first issue found."""
    line = F.col("line")
    issue = first_reason(
        ("blank", line == ""),
        ("pipe", line.contains("|")),
        ("bad_code", ~line.rlike("^[0-9]{4}")),
        ("no_name", F.rtrim(F.substring(line, 5, 1 << 30)) == ""),
        ("too_long", F.length(line) > width),
        ("unpadded", F.length(line) < width),
    )
    return registry_lines.select("root", "year", "month", "line_no", issue.alias("ISSUE")).where(
        F.col("ISSUE").isNotNull()
    )


def channel_name_history(parsed: DataFrame) -> DataFrame:
    """Every (code, name, root) with its first and last listed month and how many months list it."""
    month_start = F.make_date("year", "month", F.lit(1))
    return parsed.groupBy("EMITTENTE_CODE", "CHANNEL", F.col("root").alias("ROOT")).agg(
        F.min(month_start).alias("FIRST_MONTH"),
        F.max(month_start).alias("LAST_MONTH"),
        F.countDistinct("year", "month").cast("int").alias("MONTHS"),
    )


def channel_name_conflicts(parsed: DataFrame) -> DataFrame:
    """Codes listed under more than one name in a month, with the name the dictionary picks for that month."""
    agg = parsed.groupBy(F.col("year").alias("YEAR"), F.col("month").alias("MONTH"), "EMITTENTE_CODE").agg(
        F.countDistinct("CHANNEL").cast("int").alias("NAMES"),
        F.min(F.struct("ROOT_RANK", "CHANNEL")).alias("_k"),
    )
    return agg.where(F.col("NAMES") > 1).select("YEAR", "MONTH", "EMITTENTE_CODE", "NAMES",
                                                 F.col("_k.CHANNEL").alias("CHOSEN"))


def overlapping_statements(accepted_times: DataFrame) -> DataFrame:
    """Pairs of one person's statements on one day whose viewing intervals share a positive length.

    ``accepted_times`` holds accepted lines with ``data``, ``panel``, ``prg``,
    ``INI_STM_ts``, ``END_STM_ts`` and ``DURATA_LIVE``. Lines are first cut
    into clusters of transitively overlapping intervals (a sort per
    person-day); only clusters of two or more lines are paired, so
    non-overlapping viewing never produces candidate pairs. Those lines are
    kept in a checkpoint, since both sides of the pairs need them.
    """
    shared_folder(accepted_times.sparkSession)
    day = ["data", "panel", "prg"]
    v = accepted_times.where(F.col("INI_STM_ts").isNotNull() & (F.col("DURATA_LIVE") > 0))
    order = Window.partitionBy(*day).orderBy("INI_STM_ts", "END_STM_ts", *LINE)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    opened = v.withColumn("_reach", F.max("END_STM_ts").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("INI_STM_ts") >= F.col("_reach")), 1).otherwise(0)
    )
    clustered = opened.withColumn("CLUSTER", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = F.count(F.lit(1)).over(Window.partitionBy(*day, "CLUSTER"))
    shared = clustered.withColumn("_size", sizes).where(F.col("_size") > 1).select(
        *day, "CLUSTER", *LINE, "INI_STM_ts", "END_STM_ts"
    ).checkpoint()
    a = shared.select(*day, "CLUSTER", *[F.col(c).alias(f"{c}_a") for c in (*LINE, "INI_STM_ts", "END_STM_ts")])
    b = shared.select(*day, "CLUSTER", *[F.col(c).alias(f"{c}_b") for c in (*LINE, "INI_STM_ts", "END_STM_ts")])
    pairs = a.join(b, [*day, "CLUSTER"]).where(
        F.struct("src_file_a", "line_no_a") < F.struct("src_file_b", "line_no_b")
    )
    lo = F.greatest("INI_STM_ts_a", "INI_STM_ts_b")
    hi = F.least("END_STM_ts_a", "END_STM_ts_b")
    return pairs.where(lo < hi).select(
        F.col("data").alias("DATA"), F.col("panel").alias("PANEL"), F.col("prg").alias("PRG"),
        F.col("src_file_a").alias("SRC_FILE_A"), F.col("line_no_a").alias("LINE_NO_A"),
        F.col("src_file_b").alias("SRC_FILE_B"), F.col("line_no_b").alias("LINE_NO_B"),
        (wall_minutes(hi) - wall_minutes(lo)).cast("int").alias("OVERLAP_MINUTES"),
    )


# Reference statements (DuckDB) over the whole span, person types I and G.
_LINES = "L AS (SELECT DISTINCT * FROM viewing_statements)"
_VALIDATION = f"""{_LINES},
P AS ({LOAD_PANEL_SQL}),
PD AS (SELECT DISTINCT DATA, PANEL, PRG FROM P),
V AS (
  SELECT L.*, CASE
    WHEN NOT (L.year * 100 + L.month BETWEEN 201810 AND 202212) THEN 'outside_range'
    WHEN NOT coalesce({REAL_DAY_SQL.format(c='L.data')} AND L.data BETWEEN '20181001' AND '20221231', false)
      THEN 'bad_day'
    WHEN NOT coalesce(L.tipo IN ('I', 'G'), false) THEN 'person_type'
    WHEN NOT coalesce(L.tipo_stm IN ('L', 'V'), false) THEN 'statement_type'
    WHEN L.durata_live IS NULL THEN 'no_duration'
    WHEN PD.DATA IS NULL THEN 'no_panel'
  END AS DROP_REASON
  FROM L LEFT JOIN PD ON L.data = PD.DATA AND L.panel = PD.PANEL AND L.prg = PD.PRG
)"""

STATEMENT_VALIDATION_SQL = f"WITH {_VALIDATION}\nSELECT src_file, line_no, DROP_REASON FROM V"

PANEL_VALIDATION_SQL = f"""
WITH L AS (SELECT DISTINCT * FROM panel_days),
K AS (SELECT *, count(*) OVER (PARTITION BY data, panel, prg) AS N FROM L)
SELECT src_file, line_no, CASE
  WHEN NOT coalesce({REAL_DAY_SQL.format(c='data')}, false) THEN 'bad_day'
  WHEN NOT coalesce(tipo IN ('I', 'G'), false) THEN 'person_type'
  WHEN TRY_CAST(coalesce(fat_exp, fat_dot_exp) AS DOUBLE) IS NULL THEN 'bad_weight'
  WHEN data IS NOT NULL AND panel IS NOT NULL AND prg IS NOT NULL AND N > 1 THEN 'repeated_person_day'
END AS ISSUE
FROM K
"""

DUPLICATE_STATEMENTS_SQL = """
SELECT data, panel, prg, tipo, tipo_stm, emittente, orai_live, durata_live, totale_emittenti,
       classificazione_ascolto, classificazione_device, count(*) AS ROWS,
       count(DISTINCT (src_file, line_no)) AS LINES
FROM viewing_statements
GROUP BY ALL HAVING count(*) >= 2
"""

LATE_STATEMENTS_SQL = f"""
SELECT src_file, line_no, D AS DAY, FM AS FILE_MONTH,
       CAST(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) - D AS INTEGER) AS DAYS_LATE
FROM (SELECT DISTINCT src_file, line_no, data, year, month, delivered_at,
             CAST(strptime(data, '%Y%m%d') AS DATE) AS D, make_date(year, month, 1) AS FM
      FROM viewing_statements WHERE {REAL_DAY_SQL.format(c='data')})
WHERE date_trunc('month', D) <> FM
"""

DELIVERY_LAG_DAILY_SQL = f"""
SELECT FEED, data AS DATA, count(*) AS ROWS, min(delivered_at) AS FIRST_DELIVERED, max(delivered_at) AS LAST_DELIVERED
FROM (SELECT 'panel' AS FEED, data, delivered_at FROM panel_days
      UNION ALL SELECT 'statements' AS FEED, data, delivered_at FROM viewing_statements)
WHERE {REAL_DAY_SQL.format(c='data')}
GROUP BY FEED, data
"""

CLASS_LOOKUP_GAPS_SQL = f"""
WITH S AS ({LOAD_STATEMENTS_SQL})
SELECT DATA, KIND, CODE, count(*) AS ROWS FROM (
  SELECT DATA, 'device' AS KIND, CLASSIFICAZIONE_DEVICE AS CODE FROM S
  WHERE CLASSIFICAZIONE_DEVICE IS NOT NULL AND DESCRIZIONE_CLASSIFICAZIONE_DEVICE IS NULL
  UNION ALL
  SELECT DATA, 'viewing', CLASSIFICAZIONE_ASCOLTO FROM S
  WHERE CLASSIFICAZIONE_ASCOLTO IS NOT NULL AND DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO IS NULL
) GROUP BY ALL
"""

REGISTRY_LINE_ISSUES_SQL = """
SELECT root, year, month, line_no, ISSUE FROM (
  SELECT *, CASE
    WHEN line = '' THEN 'blank'
    WHEN contains(line, '|') THEN 'pipe'
    WHEN NOT regexp_matches(line, '^[0-9]{4}') THEN 'bad_code'
    WHEN rtrim(substr(line, 5), ' ') = '' THEN 'no_name'
    WHEN length(line) > 104 THEN 'too_long'
    WHEN length(line) < 104 THEN 'unpadded'
  END AS ISSUE FROM channel_registry_lines
) WHERE ISSUE IS NOT NULL
"""

_ALL_PARSED = REGISTRY_LINES_PARSED_SQL

CHANNEL_NAME_HISTORY_SQL = f"""
SELECT EMITTENTE_CODE, CHANNEL, ROOT, min(make_date(year, month, 1)) AS FIRST_MONTH,
       max(make_date(year, month, 1)) AS LAST_MONTH, CAST(count(DISTINCT (year, month)) AS INTEGER) AS MONTHS
FROM ({_ALL_PARSED}) GROUP BY EMITTENTE_CODE, CHANNEL, ROOT
"""

CHANNEL_NAME_CONFLICTS_SQL = f"""
SELECT year AS YEAR, month AS MONTH, EMITTENTE_CODE, CAST(count(DISTINCT CHANNEL) AS INTEGER) AS NAMES,
       arg_min(CHANNEL, (ROOT_RANK, CHANNEL)) AS CHOSEN
FROM ({_ALL_PARSED}) GROUP BY year, month, EMITTENTE_CODE HAVING count(DISTINCT CHANNEL) > 1
"""

OVERLAPPING_STATEMENTS_SQL = f"""
WITH {_VALIDATION},
T AS (SELECT data, panel, prg, src_file, line_no, {start_sql('data', 'orai_live')} AS ST,
             {minutes_sql('durata_live')} AS MIN FROM V WHERE DROP_REASON IS NULL),
U AS (SELECT *, ST + to_minutes(MIN) AS EN FROM T WHERE ST IS NOT NULL AND MIN > 0)
SELECT A.data AS DATA, A.panel AS PANEL, A.prg AS PRG, A.src_file AS SRC_FILE_A, A.line_no AS LINE_NO_A,
       B.src_file AS SRC_FILE_B, B.line_no AS LINE_NO_B,
       CAST((epoch(least(A.EN, B.EN)) - epoch(greatest(A.ST, B.ST))) / 60 AS INTEGER) AS OVERLAP_MINUTES
FROM U A JOIN U B ON A.data = B.data AND A.panel = B.panel AND A.prg = B.prg
  AND (A.src_file, A.line_no) < (B.src_file, B.line_no)
WHERE greatest(A.ST, B.ST) < least(A.EN, B.EN)
"""
