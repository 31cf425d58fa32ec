"""Single pipeline steps as jobs over the whole landed tables, for inspecting one step at a time.

Each job takes a session and the folder of landed tables and applies one
step of the loaders or the enrichment to every row, so a step's effect can be
looked at (and timed) on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelview.functions.clocks import parse_minutes
from panelview.functions.codes import person_key as person_key_column
from panelview.functions.codes import registry_code, registry_name, registry_record
from panelview.functions.measures import parse_weight
from panelview.jobs import Inputs
from panelview.operators.channels import parse_registry_lines
from panelview.operators.conform import conformed_panel_columns, statement_layout_columns
from panelview.operators.filters import filter_date_range, filter_person_type
from panelview.operators.joins import small_side
from panelview.plans import loaders
from panelview.sources.layouts import FEED_END, FEED_START, STATEMENT_TYPES


def conform_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed panel row under the twenty conformed columns (header spellings and old age headers)."""
    feed = Inputs(spark, tables_dir).feeds.panel
    return feed.select(*conformed_panel_columns(feed), "year", "month", "src_file", "line_no")


def statement_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed statement row in one layout, class columns null in files before 2022-05."""
    feed = Inputs(spark, tables_dir).feeds.statements
    return feed.select(*statement_layout_columns(feed), "year", "month", "src_file", "line_no")


def person_type_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed panel rows of person types I and G."""
    return filter_person_type(Inputs(spark, tables_dir).feeds.panel, ["I", "G"])


def statement_type_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statement rows of statement types L and V."""
    return Inputs(spark, tables_dir).feeds.statements.where(F.col("tipo_stm").isin(list(STATEMENT_TYPES)))


def date_range_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statement rows whose day is a real day of the feed span."""
    return filter_date_range(Inputs(spark, tables_dir).feeds.statements, FEED_START, FEED_END)


def duration_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statement rows with a duration (zero and negative ones stay)."""
    return Inputs(spark, tables_dir).feeds.statements.where(F.col("durata_live").isNotNull())


def _conformed_statements(inputs: Inputs) -> DataFrame:
    feed = inputs.feeds.statements
    return feed.select(*statement_layout_columns(feed))


def device_class_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with the device description of their own day (left join; repeats multiply)."""
    inputs = Inputs(spark, tables_dir)
    lookup = small_side(loaders.load_classes(inputs.feeds.device_classes, "DEVICE"))
    return _conformed_statements(inputs).join(lookup, ["DATA", "CLASSIFICAZIONE_DEVICE"], "left")


def viewing_class_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with the viewing-class description of their own day."""
    inputs = Inputs(spark, tables_dir)
    lookup = small_side(loaders.load_classes(inputs.feeds.viewing_classes, "ASCOLTO"))
    return _conformed_statements(inputs).join(lookup, ["DATA", "CLASSIFICAZIONE_ASCOLTO"], "left")


def channel_mapping_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with the override name of their channel code (left join; two override rows give two rows)."""
    inputs = Inputs(spark, tables_dir)
    mapping = small_side(inputs.mapping())
    return _conformed_statements(inputs).join(mapping, F.col("EMITTENTE") == F.col("CODE"), "left")


def channel_dictionary_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with the dictionary name of their channel code."""
    inputs = Inputs(spark, tables_dir)
    channels = small_side(inputs.channels())
    return _conformed_statements(inputs).join(channels, F.col("EMITTENTE") == F.col("EMITTENTE_CODE"), "left")


def distinct_channel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (code, name) pairs of the registry lines of all roots and months."""
    lines = Inputs(spark, tables_dir).feeds.registry_lines
    return parse_registry_lines(lines).select("EMITTENTE_CODE", "CHANNEL").distinct()


def fixed_width_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and name of every registry line (empty lines included, as parsed)."""
    lines = Inputs(spark, tables_dir).feeds.registry_lines
    record = registry_record("line")
    return lines.select("root", "year", "month", "line_no", registry_code(record).alias("EMITTENTE_CODE"),
                        registry_name(record).alias("CHANNEL"))


def person_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person key (household id then member number) of every landed panel row."""
    feed = Inputs(spark, tables_dir).feeds.panel
    return feed.select("src_file", "line_no", "panel", "prg", person_key_column("panel", "prg").alias("PANEL_PRG"))


def typed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of every panel line as doubles and durations of every statement line as ints."""
    feeds = Inputs(spark, tables_dir).feeds
    weights = feeds.panel.select(
        F.lit("panel").alias("FEED"), "src_file", "line_no",
        parse_weight(F.coalesce("fat_exp", "fat_dot_exp")).alias("FAT_EXP"),
        F.lit(None).cast("int").alias("DURATA_LIVE"),
    )
    minutes = feeds.statements.select(
        F.lit("statements").alias("FEED"), "src_file", "line_no",
        F.lit(None).cast("double").alias("FAT_EXP"), parse_minutes("durata_live").alias("DURATA_LIVE"),
    )
    return weights.unionByName(minutes)


def viewing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived columns of enriched viewing: resolved name, weighted minutes and OTT flag."""
    enriched = Inputs(spark, tables_dir).enriched(carry=("NAME_SOURCE",))
    return enriched.select("DATA", "PANEL_PRG", "EMITTENTE", "CANALE", "NAME_SOURCE", "DURATA_LIVE", "FAT_EXP",
                           "ASCOLTO_SPIEGATO", "OTT")


# Reference statements (DuckDB) over the landed tables.
PERSON_KEYS_SQL = "SELECT src_file, line_no, panel, prg, panel || prg AS PANEL_PRG FROM panel_days"

DURATION_ROWS_SQL = "SELECT * FROM viewing_statements WHERE durata_live IS NOT NULL"

STATEMENT_TYPE_ROWS_SQL = "SELECT * FROM viewing_statements WHERE tipo_stm IN ('L', 'V')"

PERSON_TYPE_ROWS_SQL = "SELECT * FROM panel_days WHERE tipo IN ('I', 'G')"

FIXED_WIDTH_FIELDS_SQL = """
SELECT root, year, month, line_no, substr(split_part(line, '|', 1), 1, 4) AS EMITTENTE_CODE,
       rtrim(substr(split_part(line, '|', 1), 5, 100), ' ') AS CHANNEL
FROM channel_registry_lines
"""

DISTINCT_CHANNEL_LINES_SQL = """
SELECT DISTINCT substr(split_part(line, '|', 1), 1, 4) AS EMITTENTE_CODE,
       rtrim(substr(split_part(line, '|', 1), 5, 100), ' ') AS CHANNEL
FROM channel_registry_lines WHERE line <> ''
"""
