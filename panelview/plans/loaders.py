"""Loaders: landed feeds to conformed panel, statements, class lookups and channel names.

Each loader takes landed DataFrames (see ``panelview.sources``) and a day
range, reads only the file months the range touches and returns a plan
without running it, apart from the small month-presence checks.

The ``*_SQL`` constants state the same results in SQL over the landed tables
(registered under their table names) for the whole feed span with person
types I and G; the tests compare each loader with its statement.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelview.operators.channels import one_name_per_code, parse_registry_lines
from panelview.operators.conform import conformed_panel_columns, null_columns, statement_layout_columns
from panelview.operators.filters import (
    filter_date_range,
    filter_person_type,
    from_file_month,
    in_file_months,
    require_months,
)
from panelview.operators.joins import small_side
from panelview.functions.codes import pad_channel_code
from panelview.sources.layouts import (
    DEFAULT_PERSON_TYPES,
    FEED_END,
    FEED_START,
    NEW_LAYOUT_FROM,
    REGISTRY_ROOTS,
    STATEMENT_COLUMNS,
    STATEMENT_TYPES,
)


def load_panel(panel_feed: DataFrame, start: dt.date = FEED_START, end: dt.date = FEED_END,
               types: str | Sequence[str] = DEFAULT_PERSON_TYPES, check_months: bool = True,
               keep: Sequence[str] = ()) -> DataFrame:
    """The twenty-column daily panel for a day range and person types.

    Reads the file months the range touches, keeps real days in the range and
    the given person types, and fills each column from whichever header
    spelling the row's file used. Repeated rows stay. ``keep`` appends landed
    columns such as ``src_file`` and ``line_no``.
    """
    months = panel_feed.where(in_file_months(start, end))
    if check_months:
        require_months(months, start, end, "panel")
    rows = filter_person_type(filter_date_range(months, start, end), types)
    return rows.select(*conformed_panel_columns(rows), *keep)


def load_panel_lines(panel_feed: DataFrame, start: dt.date = FEED_START, end: dt.date = FEED_END,
                     types: str | Sequence[str] = DEFAULT_PERSON_TYPES) -> DataFrame:
    """The loaded panel with the file and line each row came from."""
    return load_panel(panel_feed, start, end, types, keep=("src_file", "line_no"))


def load_classes(class_feed: DataFrame, kind: str, start: dt.date = FEED_START,
                 end: dt.date = FEED_END) -> DataFrame:
    """A daily class lookup (``kind`` is ``DEVICE`` or ``ASCOLTO``) renamed to the statement column it decodes.

    Only file months from 2022-05 exist; a range entirely before gives no rows.
    No day filter applies inside the months.
    """
    kind = kind.upper()
    return class_feed.where(in_file_months(start, end) & from_file_month(NEW_LAYOUT_FROM)).select(
        F.col("data").alias("DATA"),
        F.col("codice").alias(f"CLASSIFICAZIONE_{kind}"),
        F.col("descrizione").alias(f"DESCRIZIONE_CLASSIFICAZIONE_{kind}"),
    )


def load_coded_statements(statement_feed: DataFrame, start: dt.date = FEED_START, end: dt.date = FEED_END,
                          types: str | Sequence[str] = DEFAULT_PERSON_TYPES, check_months: bool = True,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Live and time-shifted statements in one layout, with class codes but not their descriptions.

    Old-layout months get null class columns. ``keep`` appends landed columns such as ``delivered_at``.
    """
    months = statement_feed.where(in_file_months(start, end))
    if check_months:
        require_months(months, start, end, "statements")
    rows = filter_person_type(filter_date_range(months, start, end), types)
    rows = rows.where(F.col("tipo_stm").isin(list(STATEMENT_TYPES)))
    return rows.select(*statement_layout_columns(rows), *keep)


def load_statements(statement_feed: DataFrame, viewing_class_feed: DataFrame, device_class_feed: DataFrame,
                    start: dt.date = FEED_START, end: dt.date = FEED_END,
                    types: str | Sequence[str] = DEFAULT_PERSON_TYPES, check_months: bool = True,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Live and time-shifted statements in one layout, with the day's class descriptions.

    Each statement is paired with every lookup row of its day and code (left joins,
    so unknown codes keep a null description). The lookups are read only when the range reaches the
    new layout; the output schema is the same either way. ``keep`` appends landed
    columns such as ``delivered_at``.
    """
    statements = load_coded_statements(statement_feed, start, end, types, check_months, keep)
    if (end.year, end.month) < NEW_LAYOUT_FROM:
        return statements.select("*", *null_columns(STATEMENT_COLUMNS[-2:])).select(*STATEMENT_COLUMNS, *keep)
    device = small_side(load_classes(device_class_feed, "DEVICE", start, end))
    viewing = small_side(load_classes(viewing_class_feed, "ASCOLTO", start, end))
    joined = statements.join(device, ["DATA", "CLASSIFICAZIONE_DEVICE"], "left").join(
        viewing, ["DATA", "CLASSIFICAZIONE_ASCOLTO"], "left"
    )
    return joined.select(*STATEMENT_COLUMNS, *keep)


def registry_lines_in_range(registry_lines: DataFrame, start: dt.date, end: dt.date,
                            roots: Sequence[str] = REGISTRY_ROOTS, check_months: bool = True) -> DataFrame:
    """Parsed registry lines of the given roots in the months a range touches."""
    lines = registry_lines.where(in_file_months(start, end) & F.col("root").isin(list(roots)))
    if check_months:
        require_months(lines, start, end, "registry", keys=("root",), expected=[(r,) for r in roots])
    return parse_registry_lines(lines, roots)


def load_channels(registry_lines: DataFrame, start: dt.date = FEED_START, end: dt.date = FEED_END,
                  roots: Sequence[str] = REGISTRY_ROOTS, check_months: bool = True) -> DataFrame:
    """Channel dictionary: one name per four-character code over all roots and months of a range.

    A code's name comes from its latest month, then the earliest root in
    ``roots``, then the smallest name, so the result does not depend on row
    order or repeated lines.
    """
    return one_name_per_code(registry_lines_in_range(registry_lines, start, end, roots, check_months))


def load_channel_mapping(overrides: DataFrame) -> DataFrame:
    """Override names with codes padded to four characters (``7`` -> ``0007``, ``12345`` -> ``1234``)."""
    return overrides.select(pad_channel_code("code").alias("CODE"), F.col("canale").alias("CANALE"))


# Reference statements over the whole span (2018-10-01 to 2022-12-31), person types I and G.
REAL_DAY_SQL = "(regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL)"

LOAD_PANEL_LINES_SQL = f"""
SELECT src_file, line_no, data AS DATA, panel AS PANEL, prg AS PRG, tipo AS TIPO,
       coalesce(fat_exp, fat_dot_exp) AS FAT_EXP, cs AS CS, cse AS CSE, studi AS STUDI, sesso AS SESSO,
       coalesce(eta11, CASE WHEN year * 100 + month <= 201909 THEN eta12 END) AS ETA11,
       abbonato AS ABBONATO,
       coalesce(eta22, CASE WHEN year * 100 + month <= 201909 THEN eta23 END) AS ETA22,
       sky_cinema AS SKY_CINEMA, sky_sport AS SKY_SPORT, sky_calcio AS SKY_CALCIO, mysky AS MYSKY,
       nuoveclassieta AS NUOVECLASSIETA, regione AS REGIONE, coalesce(cse30, cse3_dot_0) AS CSE30,
       broadband AS BROADBAND
FROM panel_days
WHERE year * 100 + month BETWEEN 201810 AND 202212
  AND {REAL_DAY_SQL.format(c='data')} AND data BETWEEN '20181001' AND '20221231'
  AND tipo IN ('I', 'G')
"""

LOAD_PANEL_SQL = LOAD_PANEL_LINES_SQL.replace("SELECT src_file, line_no, data AS DATA,", "SELECT data AS DATA,")

LOAD_VIEWING_CLASSES_SQL = """
SELECT data AS DATA, codice AS CLASSIFICAZIONE_ASCOLTO, descrizione AS DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO
FROM viewing_class_days
WHERE year * 100 + month BETWEEN 202205 AND 202212
"""

LOAD_DEVICE_CLASSES_SQL = """
SELECT data AS DATA, codice AS CLASSIFICAZIONE_DEVICE, descrizione AS DESCRIZIONE_CLASSIFICAZIONE_DEVICE
FROM device_class_days
WHERE year * 100 + month BETWEEN 202205 AND 202212
"""

LOAD_CODED_STATEMENTS_SQL = f"""
  SELECT data AS DATA, panel AS PANEL, prg AS PRG, tipo AS TIPO, tipo_stm AS TIPO_STM,
         emittente AS EMITTENTE, orai_live AS ORAI_LIVE, durata_live AS DURATA_LIVE,
         CASE WHEN year * 100 + month >= 202205 THEN totale_emittenti END AS TOTALE_EMITTENTI,
         CASE WHEN year * 100 + month >= 202205 THEN classificazione_ascolto END AS CLASSIFICAZIONE_ASCOLTO,
         CASE WHEN year * 100 + month >= 202205 THEN classificazione_device END AS CLASSIFICAZIONE_DEVICE
  FROM viewing_statements
  WHERE year * 100 + month BETWEEN 201810 AND 202212
    AND {REAL_DAY_SQL.format(c='data')} AND data BETWEEN '20181001' AND '20221231'
    AND tipo IN ('I', 'G') AND tipo_stm IN ('L', 'V')
"""

LOAD_STATEMENTS_SQL = f"""
WITH s AS ({LOAD_CODED_STATEMENTS_SQL}), d AS ({LOAD_DEVICE_CLASSES_SQL}), v AS ({LOAD_VIEWING_CLASSES_SQL})
SELECT s.DATA, s.PANEL, s.PRG, s.TIPO, s.TIPO_STM, s.EMITTENTE, s.ORAI_LIVE, s.DURATA_LIVE,
       s.TOTALE_EMITTENTI, s.CLASSIFICAZIONE_ASCOLTO, s.CLASSIFICAZIONE_DEVICE,
       d.DESCRIZIONE_CLASSIFICAZIONE_DEVICE, v.DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO
FROM s
LEFT JOIN d ON s.DATA = d.DATA AND s.CLASSIFICAZIONE_DEVICE = d.CLASSIFICAZIONE_DEVICE
LEFT JOIN v ON s.DATA = v.DATA AND s.CLASSIFICAZIONE_ASCOLTO = v.CLASSIFICAZIONE_ASCOLTO
"""

REGISTRY_LINES_PARSED_SQL = """
SELECT root AS ROOT, CASE root WHEN 'national' THEN 0 WHEN 'local' THEN 1 WHEN 'circuit' THEN 2 END AS ROOT_RANK,
       year, month,
       substr(split_part(line, '|', 1), 1, 4) AS EMITTENTE_CODE,
       rtrim(substr(split_part(line, '|', 1), 5, 100), ' ') AS CHANNEL
FROM channel_registry_lines
WHERE year * 100 + month BETWEEN 201810 AND 202212 AND root IN ('national', 'local', 'circuit') AND line <> ''
"""

LOAD_CHANNELS_SQL = f"""
SELECT EMITTENTE_CODE, arg_min(CHANNEL, (-(year * 12 + month), ROOT_RANK, CHANNEL)) AS CHANNEL
FROM ({REGISTRY_LINES_PARSED_SQL})
GROUP BY EMITTENTE_CODE
"""

LOAD_CHANNEL_MAPPING_SQL = """
SELECT CASE WHEN length(code) >= 4 THEN substr(code, 1, 4) ELSE lpad(code, 4, '0') END AS CODE, canale AS CANALE
FROM channel_overrides
"""
