"""Enrichment: join panel, statements and channel names into one row per viewing.

The only large join is panel to statements on (DATA, PANEL, PRG); Spark
shuffles both sides on that key, and adaptive execution splits skewed
partitions of either side because the join is inner. The channel overrides
and dictionary are broadcast after a proven size bound. All times are native
column expressions, so the whole enrichment stays in generated JVM code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelview.functions.clocks import broadcast_start, parse_minutes, viewing_end
from panelview.functions.codes import person_key
from panelview.functions.measures import OttRule, ott_flag, parse_weight, resolve_channel_name, weighted_minutes
from panelview.operators.joins import small_side
from panelview.plans.loaders import (
    LOAD_CHANNEL_MAPPING_SQL,
    LOAD_CHANNELS_SQL,
    LOAD_PANEL_SQL,
    LOAD_STATEMENTS_SQL,
    REAL_DAY_SQL,
)
from panelview.sources.layouts import PANEL_COLUMNS, STATEMENT_COLUMNS

PERSON_DAY = ["DATA", "PANEL", "PRG"]

ENRICHED_COLUMNS = (
    "DATA", "PANEL_PRG", "FAT_EXP", "CANALE", "EMITTENTE", "TOTALE_EMITTENTI", "CLASSIFICAZIONE_ASCOLTO",
    "CLASSIFICAZIONE_DEVICE", "DESCRIZIONE_CLASSIFICAZIONE_DEVICE", "DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO",
    "INI_STM_ts", "END_STM_ts", "DURATA_LIVE", "ASCOLTO_SPIEGATO", "OTT",
)

_TYPES = {"FAT_EXP": DoubleType(), "INI_STM_ts": TimestampNTZType(), "END_STM_ts": TimestampNTZType(),
          "DURATA_LIVE": IntegerType(), "ASCOLTO_SPIEGATO": DoubleType(), "YEAR": IntegerType(),
          "MONTH": IntegerType()}
# Schema of the stored enriched table: the fifteen columns plus YEAR and MONTH of DATA.
ENRICHED_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType()), True)
                              for c in (*ENRICHED_COLUMNS, "YEAR", "MONTH")])

# Where a viewing's channel name came from.
NAME_FROM_OVERRIDE = "override"
NAME_FROM_REGISTRY = "registry"
NAME_FROM_DEFAULT = "other"
NAME_MISSING = "none"


def by_person_day(panel: DataFrame) -> DataFrame:
    """``panel`` marked to be shuffled to its statements, however small its files are.

    Panel columns take tens of times more memory than Parquet needs for them. Spark would
    judge by the files, and gather millions of panel rows in the driver to broadcast them.
    """
    return panel.hint("merge")


def join_panel_statements(panel: DataFrame, statements: DataFrame) -> DataFrame:
    """Every person-day of the panel with its statements; non-viewers keep null statement columns."""
    return by_person_day(panel).join(statements.drop("TIPO"), PERSON_DAY, "left").select(
        *PANEL_COLUMNS, *[c for c in STATEMENT_COLUMNS if c not in PANEL_COLUMNS]
    )


def enrich_viewing(panel: DataFrame, statements: DataFrame, channels: DataFrame, mapping: DataFrame,
                   rule: OttRule = OttRule(), carry: Sequence[str] = ()) -> DataFrame:
    """One row per matched viewing with channel name, start, end, weighted minutes and OTT flag.

    ``panel`` and ``statements`` are the loaders' outputs; ``channels`` the
    dictionary (``EMITTENTE_CODE``, ``CHANNEL``) and ``mapping`` the padded
    overrides (``CODE``, ``CANALE``). Statements without a duration and
    person-days without statements drop out; a code with several override
    rows repeats the viewing once per row.

    ``carry`` names extra columns to keep after the fifteen: any panel column
    (such as ``SESSO`` or ``REGIONE``), ``PANEL``, ``PRG``, ``TIPO``,
    ``TIPO_STM``, ``ORAI_LIVE`` or ``NAME_SOURCE`` (where the name came from).
    """
    stm = statements.where(F.col("DURATA_LIVE").isNotNull()).drop("TIPO")
    viewing = by_person_day(panel).join(stm, PERSON_DAY, "inner")
    viewing = viewing.join(small_side(mapping.withColumnRenamed("CANALE", "OVERRIDE_NAME")),
                           F.col("EMITTENTE") == F.col("CODE"), "left")
    viewing = viewing.join(small_side(channels.withColumnRenamed("CHANNEL", "REGISTRY_NAME")),
                           F.col("EMITTENTE") == F.col("EMITTENTE_CODE"), "left")

    minutes = parse_minutes("DURATA_LIVE")
    weight = parse_weight("FAT_EXP")
    start = broadcast_start("DATA", "ORAI_LIVE")
    extra = {
        "NAME_SOURCE": F.when(F.col("OVERRIDE_NAME").isNotNull(), F.lit(NAME_FROM_OVERRIDE))
        .when(F.col("REGISTRY_NAME").isNotNull(), F.lit(NAME_FROM_REGISTRY))
        .when(F.col("EMITTENTE").isNotNull(), F.lit(NAME_FROM_DEFAULT))
        .otherwise(F.lit(NAME_MISSING)),
    }
    measured = viewing.select(
        "*",
        weight.alias("_weight"),
        minutes.alias("_minutes"),
        start.alias("_start"),
    )
    out = measured.select(
        "DATA",
        person_key("PANEL", "PRG").alias("PANEL_PRG"),
        F.col("_weight").alias("FAT_EXP"),
        resolve_channel_name("OVERRIDE_NAME", "REGISTRY_NAME", "EMITTENTE").alias("CANALE"),
        "EMITTENTE",
        "TOTALE_EMITTENTI",
        "CLASSIFICAZIONE_ASCOLTO",
        "CLASSIFICAZIONE_DEVICE",
        "DESCRIZIONE_CLASSIFICAZIONE_DEVICE",
        "DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO",
        F.col("_start").alias("INI_STM_ts"),
        viewing_end("_start", "_minutes").alias("END_STM_ts"),
        F.col("_minutes").alias("DURATA_LIVE"),
        weighted_minutes("_weight", "_minutes").alias("ASCOLTO_SPIEGATO"),
        ott_flag("_minutes", "BROADBAND", "EMITTENTE", "CLASSIFICAZIONE_ASCOLTO", "CLASSIFICAZIONE_DEVICE",
                 rule).alias("OTT"),
        *[extra[c].alias(c) if c in extra else F.col(c) for c in carry],
    )
    return out


def line_times(lines: DataFrame, *keep: str) -> DataFrame:
    """Start, end and integer minutes of landed statement lines, with file, line and the columns to ``keep``."""
    minutes = parse_minutes("durata_live")
    start = broadcast_start("data", "orai_live")
    return lines.select(
        "src_file",
        "line_no",
        *keep,
        start.alias("INI_STM_ts"),
        viewing_end(start, minutes).alias("END_STM_ts"),
        minutes.alias("DURATA_LIVE"),
    )


def statement_times(statement_feed: DataFrame) -> DataFrame:
    """Start, end and integer minutes of every distinct statement line (``src_file``, ``line_no``).

    Repeated copies of a line are identical, so one is kept per line; the
    de-duplication shuffles only the five columns needed.
    """
    return line_times(statement_feed.select("src_file", "line_no", "data", "orai_live", "durata_live").distinct())


# Reference statements (DuckDB) over the whole span, person types I and G.
def minutes_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def weight_sql(c: str) -> str:
    return f"TRY_CAST({c} AS DOUBLE)"


def start_sql(d: str, t: str) -> str:
    hh, mm = f"CAST(substr({t}, 1, 2) AS INTEGER)", f"CAST(substr({t}, 3, 2) AS INTEGER)"
    return (
        f"CASE WHEN {REAL_DAY_SQL.format(c=d)} AND regexp_full_match({t}, '[0-9]{{4}}') "
        f"AND {hh} <= 47 AND {mm} <= 59 "
        f"THEN CAST(strptime({d}, '%Y%m%d') AS TIMESTAMP) + to_minutes({hh} * 60 + {mm}) END"
    )


STATEMENT_TIMES_SQL = f"""
WITH l AS (SELECT DISTINCT src_file, line_no, data, orai_live, durata_live FROM viewing_statements),
m AS (SELECT src_file, line_no, {start_sql('data', 'orai_live')} AS INI_STM_ts,
             {minutes_sql('durata_live')} AS DURATA_LIVE FROM l)
SELECT src_file, line_no, INI_STM_ts, INI_STM_ts + to_minutes(DURATA_LIVE) AS END_STM_ts, DURATA_LIVE FROM m
"""

ENRICHED_WITH_SQL = f"""
P AS ({LOAD_PANEL_SQL}),
S AS ({LOAD_STATEMENTS_SQL}),
C AS ({LOAD_CHANNELS_SQL}),
M AS ({LOAD_CHANNEL_MAPPING_SQL}),
J AS (
  SELECT P.DATA, P.PANEL, P.PRG, P.TIPO AS PANEL_TIPO, P.SESSO, P.ETA11, P.REGIONE, P.BROADBAND,
         S.TIPO_STM, S.EMITTENTE, S.TOTALE_EMITTENTI, S.CLASSIFICAZIONE_ASCOLTO, S.CLASSIFICAZIONE_DEVICE,
         S.DESCRIZIONE_CLASSIFICAZIONE_DEVICE, S.DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO,
         {weight_sql('P.FAT_EXP')} AS W,
         {minutes_sql('S.DURATA_LIVE')} AS MIN,
         {start_sql('S.DATA', 'S.ORAI_LIVE')} AS ST,
         M.CANALE AS OVERRIDE_NAME, C.CHANNEL AS REGISTRY_NAME
  FROM P JOIN S ON P.DATA = S.DATA AND P.PANEL = S.PANEL AND P.PRG = S.PRG
  LEFT JOIN M ON S.EMITTENTE = M.CODE
  LEFT JOIN C ON S.EMITTENTE = C.EMITTENTE_CODE
  WHERE S.DURATA_LIVE IS NOT NULL
),
E AS (
  SELECT DATA, PANEL || PRG AS PANEL_PRG, W AS FAT_EXP,
         coalesce(OVERRIDE_NAME, REGISTRY_NAME, CASE WHEN EMITTENTE IS NOT NULL THEN 'ALTRO' END) AS CANALE,
         EMITTENTE, TOTALE_EMITTENTI, CLASSIFICAZIONE_ASCOLTO, CLASSIFICAZIONE_DEVICE,
         DESCRIZIONE_CLASSIFICAZIONE_DEVICE, DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO,
         ST AS INI_STM_ts, ST + to_minutes(MIN) AS END_STM_ts, MIN AS DURATA_LIVE,
         (W * MIN) / 1000 AS ASCOLTO_SPIEGATO,
         CASE WHEN MIN >= 15 AND BROADBAND = '1' AND EMITTENTE = '9994' AND CLASSIFICAZIONE_ASCOLTO IN ('4', '5')
                   AND CLASSIFICAZIONE_DEVICE IN ('1', '3', '5') THEN 'y' ELSE 'n' END AS OTT,
         PANEL, PRG, PANEL_TIPO AS TIPO, TIPO_STM, SESSO, ETA11, REGIONE,
         CASE WHEN OVERRIDE_NAME IS NOT NULL THEN 'override' WHEN REGISTRY_NAME IS NOT NULL THEN 'registry'
              WHEN EMITTENTE IS NOT NULL THEN 'other' ELSE 'none' END AS NAME_SOURCE
  FROM J
)"""

ENRICH_VIEWING_SQL = f"""
WITH {ENRICHED_WITH_SQL}
SELECT {', '.join(ENRICHED_COLUMNS)} FROM E
"""

JOIN_PANEL_STATEMENTS_SQL = f"""
WITH P AS ({LOAD_PANEL_SQL}), S AS ({LOAD_STATEMENTS_SQL})
SELECT P.*, S.TIPO_STM, S.EMITTENTE, S.ORAI_LIVE, S.DURATA_LIVE, S.TOTALE_EMITTENTI, S.CLASSIFICAZIONE_ASCOLTO,
       S.CLASSIFICAZIONE_DEVICE, S.DESCRIZIONE_CLASSIFICAZIONE_DEVICE, S.DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO
FROM P LEFT JOIN S ON P.DATA = S.DATA AND P.PANEL = S.PANEL AND P.PRG = S.PRG
"""

ENRICHED_VIEWING_BUILD_SQL = f"""
WITH {ENRICHED_WITH_SQL}
SELECT {', '.join(ENRICHED_COLUMNS)}, CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR,
       CAST(substr(DATA, 5, 2) AS INTEGER) AS MONTH
FROM E
"""
