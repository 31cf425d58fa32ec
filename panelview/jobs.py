"""Ready-to-run jobs: each takes a session and the folder holding the landed tables.

Every job reads the six landed feeds (``panel_days.parquet``,
``viewing_statements.parquet``, ...) from ``tables_dir``, works over the whole
feed span with person types I and G, and returns its result as a DataFrame
without collecting it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelview.plans import (
    audience,
    enrichment,
    erasure,
    estimates,
    flows,
    history,
    loaders,
    modeling,
    names,
    nightly,
    quality,
    recovery,
    stores,
    summaries,
    trial,
)
from panelview.plans import panel as panel_plans
from panelview.session import store_path
from panelview.sources import files
from panelview.sources.layouts import (
    DEFAULT_PERSON_TYPES,
    FEED_END,
    FEED_START,
    NEW_LAYOUT_FROM,
    REGISTRY_ROOTS,
    STATEMENT_DATA_COLUMNS,
    TRIAL_START,
)
from panelview.sources.tables import TRIAL_STATEMENTS, VIEWING_STATEMENTS, Feeds, read_table


class Inputs:
    """The conformed inputs of one feed folder, built on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.feeds = Feeds.from_folder(spark, tables_dir)

    def panel(self) -> DataFrame:
        return loaders.load_panel(self.feeds.panel)

    def statements(self) -> DataFrame:
        return loaders.load_statements(self.feeds.statements, self.feeds.viewing_classes, self.feeds.device_classes)

    def channels(self) -> DataFrame:
        return loaders.load_channels(self.feeds.registry_lines)

    def mapping(self) -> DataFrame:
        return loaders.load_channel_mapping(self.feeds.overrides)

    def enriched(self, carry: Sequence[str] = ()) -> DataFrame:
        return enrichment.enrich_viewing(self.panel(), self.statements(), self.channels(), self.mapping(),
                                         carry=carry)


def load_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed daily panel."""
    return Inputs(spark, tables_dir).panel()


def load_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed statements with class descriptions."""
    return Inputs(spark, tables_dir).statements()


def load_viewing_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily viewing-class lookup."""
    return loaders.load_classes(Inputs(spark, tables_dir).feeds.viewing_classes, "ASCOLTO")


def load_device_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily device-class lookup."""
    return loaders.load_classes(Inputs(spark, tables_dir).feeds.device_classes, "DEVICE")


def load_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dictionary."""
    return Inputs(spark, tables_dir).channels()


def load_channel_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded channel overrides."""
    return Inputs(spark, tables_dir).mapping()


def enrich_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched viewing table (the flagship)."""
    return Inputs(spark, tables_dir).enriched()


def enrich_from_files(spark: SparkSession, folder: str, start: dt.date = FEED_START, end: dt.date = FEED_END,
                      types: str | Sequence[str] = DEFAULT_PERSON_TYPES) -> DataFrame:
    """Enriched viewing straight from raw monthly text files.

    ``folder`` holds ``panel``, ``statements``, ``viewing_class``, ``device_class`` and the
    registries ``national``, ``local`` and ``circuit``, each with month folders, and the
    overrides in ``overrides.csv``. Only months that the range touches are read, and a
    missing one fails naming its folder.
    """
    classes_from = max(start, dt.date(*NEW_LAYOUT_FROM, 1))

    def classes(name: str) -> DataFrame | None:
        return files.read_monthly_feed(spark, f"{folder}/{name}", classes_from, end) if classes_from <= end else None

    def monthly(name: str) -> DataFrame:
        return files.read_monthly_feed(spark, f"{folder}/{name}", start, end, every_month=True)

    panel = loaders.load_panel(monthly("panel"), start, end, types, check_months=False)
    statements = loaders.load_statements(monthly("statements"), classes("viewing_class"), classes("device_class"),
                                         start, end, types, check_months=False)
    registries = files.read_registry_lines(spark, [(r, f"{folder}/{r}") for r in REGISTRY_ROOTS], start, end)
    mapping = loaders.load_channel_mapping(files.read_channel_overrides(spark, f"{folder}/overrides.csv"))
    return enrichment.enrich_viewing(panel, statements, loaders.load_channels(registries, start, end), mapping)


def recover_lost_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing on days without a panel row, enriched with the person's row of up to a week before."""
    inputs = Inputs(spark, tables_dir)
    return recovery.recover_lost_viewing(inputs.panel(), inputs.statements(), inputs.channels(), inputs.mapping())


def join_panel_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel person-days with their statements, non-viewers kept."""
    inputs = Inputs(spark, tables_dir)
    return enrichment.join_panel_statements(inputs.panel(), inputs.statements())


def statement_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and minutes of every statement line."""
    return enrichment.statement_times(Inputs(spark, tables_dir).feeds.statements)


def _enriched(spark: SparkSession, tables_dir: str, *carry: str) -> DataFrame:
    return Inputs(spark, tables_dir).enriched(carry=carry)


def _person_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return audience.person_daily_viewing(inputs.panel(), inputs.statements())


def channel_daily_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily audience per channel name."""
    return audience.channel_daily_audience(_enriched(spark, tables_dir))


def channel_daily_audience_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted minutes per channel and device, in total and over the internet."""
    return audience.channel_daily_audience_by_device(_enriched(spark, tables_dir))


def channel_audience_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers each channel kept, gained and lost from month to month."""
    inputs = Inputs(spark, tables_dir)
    return audience.channel_audience_turnover(inputs.panel(), inputs.enriched())


def channel_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of weighted minutes per channel."""
    return audience.channel_daily_share(_enriched(spark, tables_dir))


def channel_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reach per channel, counted and weighted."""
    return audience.channel_daily_reach(_enriched(spark, tables_dir))


def hourly_channel_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted minutes per clock hour and channel."""
    return audience.hourly_channel_audience(_enriched(spark, tables_dir))


def audience_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted minutes per day and channel as known overnight, after a week and in the end."""
    inputs = Inputs(spark, tables_dir)
    landed = ("delivered_at",)
    panel = loaders.load_panel(inputs.feeds.panel, keep=landed)
    statements = loaders.load_statements(inputs.feeds.statements, inputs.feeds.viewing_classes,
                                         inputs.feeds.device_classes, keep=landed)
    return audience.audience_revisions(enrichment.enrich_viewing(
        panel.withColumnRenamed("delivered_at", "PANEL_LANDED"),
        statements.withColumnRenamed("delivered_at", "STATEMENT_LANDED"),
        inputs.channels(), inputs.mapping(), carry=("PANEL_LANDED", "STATEMENT_LANDED"),
    ))


def household_co_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes watched per day and channel, and those watched together at home."""
    return audience.household_co_viewing(_enriched(spark, tables_dir, "PANEL", "PRG"))


def campaign_slot_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten channel-hours a month that together reach the most people."""
    return audience.campaign_slot_plan(_enriched(spark, tables_dir))


def minute_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted audience per minute and channel."""
    return audience.minute_audience(_enriched(spark, tables_dir))


def person_daily_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing per panel person and day, non-viewers included."""
    return _person_days(spark, tables_dir)


def daily_viewing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted average viewing minutes per individual."""
    return audience.daily_viewing_time(_person_days(spark, tables_dir))


def audience_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily channel audience by sex and age class."""
    return audience.audience_by_demographic(_enriched(spark, tables_dir, "SESSO", "ETA11"))


def audience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly audience by channel, sex, age class and region with every subtotal."""
    return audience.audience_cube(_enriched(spark, tables_dir, "SESSO", "ETA11", "REGIONE"))


def audience_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weighted minutes per channel with confidence bounds."""
    return estimates.audience_confidence(_enriched(spark, tables_dir, "PANEL"))


def panel_weight_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weights brought to the month's totals by sex, age class and region, as if nobody were missing."""
    people = estimates.members(Inputs(spark, tables_dir).panel())
    return estimates.calibrate_weights(people, estimates.monthly_totals(people))


def regional_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly channel shares within each region."""
    return audience.regional_channel_share(_enriched(spark, tables_dir, "REGIONE"))


def household_daily_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and day: members, guests, viewers and minutes."""
    inputs = Inputs(spark, tables_dir)
    return audience.household_daily_viewing(inputs.panel(), inputs.enriched(carry=("PANEL", "PRG", "TIPO")))


def timeshift_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily live and time-shifted split per channel."""
    return audience.timeshift_share(_enriched(spark, tables_dir, "TIPO_STM"))


def ott_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and share of OTT viewing."""
    return audience.ott_daily_summary(_enriched(spark, tables_dir))


def top_channels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten channels with the most weighted minutes each day."""
    return audience.top_channels_daily(_enriched(spark, tables_dir))


def channel_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weighted minutes, share and rank per channel."""
    return audience.channel_monthly_ranking(_enriched(spark, tables_dir))


def channel_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of channel shares."""
    return audience.channel_share_change(audience.channel_monthly_ranking(_enriched(spark, tables_dir)))


def unmapped_channel_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly viewing of codes no override or registry names."""
    return audience.unmapped_channel_codes(_enriched(spark, tables_dir))


def channel_resolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly split of viewing by where the channel name came from."""
    return audience.channel_resolution_summary(_enriched(spark, tables_dir, "NAME_SOURCE"))


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distribution of days viewed per channel."""
    return audience.reach_frequency(_enriched(spark, tables_dir))


def cumulative_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel reach accumulated from the first of the month."""
    return audience.cumulative_reach(_enriched(spark, tables_dir))


def viewing_time_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily decile cut points of minutes viewed per person."""
    return audience.viewing_time_deciles(_person_days(spark, tables_dir))


def approx_viewing_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of minutes among viewers."""
    return audience.approx_viewing_time_quantiles(_person_days(spark, tables_dir))


def approx_channel_monthly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly distinct viewers per channel."""
    return audience.approx_channel_monthly_reach(_enriched(spark, tables_dir))


def expand_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per panel person and day of their tenure."""
    return panel_plans.expand_days(Inputs(spark, tables_dir).panel())


def expand_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per panel person and month of their tenure."""
    return panel_plans.expand_months(Inputs(spark, tables_dir).panel())


def panel_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of a person's tenure without a panel row."""
    return panel_plans.panel_missing_days(Inputs(spark, tables_dir).panel())


def panel_membership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous membership spells of individuals."""
    return panel_plans.panel_membership_spells(Inputs(spark, tables_dir).panel())


def panel_tenure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of individuals still in the panel after each number of days."""
    return panel_plans.panel_tenure_survival(Inputs(spark, tables_dir).panel())


def panel_daily_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily persons and represented population by person type."""
    return panel_plans.panel_daily_universe(Inputs(spark, tables_dir).panel())


def panel_weight_drift(spark: SparkSession, tables_dir: str, tolerance: str = "0.2") -> DataFrame:
    """Each person's change of weight from day to day, with jumps beyond a tolerance marked."""
    return panel_plans.panel_weight_drift(Inputs(spark, tables_dir).panel(), tolerance)


def panel_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header layout of each panel file."""
    return panel_plans.panel_file_layouts(Inputs(spark, tables_dir).feeds.panel)


def statement_validation(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Each statement line with the first reason it is dropped; writes clean and quarantine tables."""
    inputs = Inputs(spark, tables_dir)
    checked = quality.statement_checks(inputs.feeds.statements, inputs.panel())
    folder = store_path(spark, "statement_validation", tables_dir, store_root)
    saved = stores.write_checked(spark, checked, folder, "DROP_REASON", clean=True)
    return saved.select("src_file", "line_no", "DROP_REASON")


def panel_validation(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Each panel line with its first issue; writes a quarantine table of flagged lines."""
    checked = quality.panel_checks(Inputs(spark, tables_dir).feeds.panel)
    folder = store_path(spark, "panel_validation", tables_dir, store_root)
    saved = stores.write_checked(spark, checked, folder, "ISSUE", clean=False)
    return saved.select("src_file", "line_no", "ISSUE")


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements delivered more than once."""
    return quality.duplicate_statements(Inputs(spark, tables_dir).feeds.statements, STATEMENT_DATA_COLUMNS)


def late_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements filed in a later month than their broadcast day."""
    return quality.late_statements(Inputs(spark, tables_dir).feeds.statements)


def delivery_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last landing time per feed and day."""
    feeds = Inputs(spark, tables_dir).feeds
    return quality.delivery_lag_daily(feeds.panel, feeds.statements)


def class_lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes the day's lookup does not describe."""
    return quality.class_lookup_gaps(Inputs(spark, tables_dir).statements())


def registry_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines that break the fixed-width layout."""
    return quality.registry_line_issues(Inputs(spark, tables_dir).feeds.registry_lines)


def channel_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name of every channel code per registry root."""
    lines = Inputs(spark, tables_dir).feeds.registry_lines
    return quality.channel_name_history(loaders.registry_lines_in_range(lines, FEED_START, FEED_END))


def class_descriptions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with the latest class descriptions known on their day."""
    feeds = Inputs(spark, tables_dir).feeds
    return history.class_descriptions_as_of(loaders.load_coded_statements(feeds.statements),
                                            loaders.load_classes(feeds.device_classes, "DEVICE"),
                                            loaders.load_classes(feeds.viewing_classes, "ASCOLTO"))


def channel_names_valid_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched viewing with the channel names of its own time."""
    inputs = Inputs(spark, tables_dir)
    parsed = loaders.registry_lines_in_range(inputs.feeds.registry_lines, FEED_START, FEED_END)
    return history.channel_names_valid_then(inputs.enriched(carry=("NAME_SOURCE",)), parsed)


def channel_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with several names in one month."""
    lines = Inputs(spark, tables_dir).feeds.registry_lines
    return quality.channel_name_conflicts(loaders.registry_lines_in_range(lines, FEED_START, FEED_END))


def channel_name_matches(spark: SparkSession, tables_dir: str, percent: int = 15) -> DataFrame:
    """Codes whose channel names are equal or nearly so."""
    inputs = Inputs(spark, tables_dir)
    parsed = loaders.registry_lines_in_range(inputs.feeds.registry_lines, FEED_START, FEED_END)
    return names.channel_name_matches(names.channel_entries(parsed, inputs.mapping()), percent)


def overlapping_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping statement pairs of one person on one day."""
    inputs = Inputs(spark, tables_dir)
    checked = quality.statement_checks(inputs.feeds.statements, inputs.panel())
    accepted = checked.where(F.col("DROP_REASON").isNull())
    return quality.overlapping_statements(enrichment.line_times(accepted, "data", "panel", "prg"))


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous viewing sessions per person and channel."""
    return flows.viewing_sessions(_enriched(spark, tables_dir))


def channel_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily channel-to-channel switches."""
    return flows.channel_switches(_enriched(spark, tables_dir))


def audience_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly audience overlap of channel pairs."""
    return flows.audience_duplication(_enriched(spark, tables_dir))


def channel_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run attention share of each channel in the switching flow."""
    return flows.channel_flow_rank(flows.channel_switches(_enriched(spark, tables_dir)))


def enriched_viewing_build(spark: SparkSession, tables_dir: str, start: dt.date = FEED_START,
                           end: dt.date = FEED_END, store_root: str | None = None) -> DataFrame:
    """Build (or resume) the stored enriched table by month for a range and return the stored table."""
    inputs = Inputs(spark, tables_dir)
    table = store_path(spark, "enriched_viewing", tables_dir, store_root)

    def compute() -> DataFrame:
        return enrichment.enrich_viewing(
            loaders.load_panel(inputs.feeds.panel, start, end),
            loaders.load_statements(inputs.feeds.statements, inputs.feeds.viewing_classes,
                                    inputs.feeds.device_classes, start, end),
            loaders.load_channels(inputs.feeds.registry_lines, start, end),
            inputs.mapping(),
        )

    stores.build_monthly_table(spark, table, stores.scope_of(tables_dir, start, end), start, end, compute)
    return stores.read_monthly_table(spark, table, enrichment.ENRICHED_SCHEMA)


def erase_departed_households(spark: SparkSession, tables_dir: str, run_day: dt.date = FEED_END, months_kept: int = 24,
                              store_root: str | None = None) -> DataFrame:
    """Erase viewing of households long gone from a stored table (built on the first run) and return the log."""
    inputs = Inputs(spark, tables_dir)
    table = store_path(spark, "household_viewing", tables_dir, store_root)
    scope = stores.scope_of(tables_dir, FEED_START, FEED_END)
    if not stores.CommitLog(spark, table).finished(scope):
        stores.build_monthly_table(spark, table, scope, FEED_START, FEED_END, lambda: inputs.enriched(carry=("PANEL",)))
    return erasure.erase_departed(spark, table, inputs.panel(), run_day, months_kept)


def stored_reach_summaries(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Summarise the days not stored yet; return quarterly reach per channel as the stored summaries tell it."""
    table = store_path(spark, "reach_summaries", tables_dir, store_root)
    summaries.store_new_days(spark, table, _enriched(spark, tables_dir))
    return summaries.quarterly_reach(summaries.read_summaries(spark, table))


def nightly_enrichment_run(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Take in whatever landed since the last run, bring the stored viewing up to date and return the run log."""
    feeds = Inputs(spark, tables_dir).feeds
    table = store_path(spark, "nightly_viewing", tables_dir, store_root)
    return nightly.take_in(spark, f"{table}/{nightly.lookup_print(feeds)}", feeds)


def channel_dictionary_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge registry months one at a time into a stored dictionary and return it."""
    lines = Inputs(spark, tables_dir).feeds.registry_lines
    table = store_path(spark, "channel_dictionary", tables_dir, store_root)
    parsed = loaders.registry_lines_in_range(lines, FEED_START, FEED_END)
    merged = stores.merge_dictionary_months(spark, table, parsed, FEED_START, FEED_END)
    return merged.select("EMITTENTE_CODE", "CHANNEL")


def panel_member_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge each month's panel into a stored attribute history and return it."""
    feed = Inputs(spark, tables_dir).feeds.panel
    table = store_path(spark, "member_history", tables_dir, store_root)
    members = stores.member_rows(loaders.load_panel_lines(feed))
    history = stores.merge_history_months(spark, table, members, FEED_START, FEED_END)
    return stores.history_output(history)


def meter_trial_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per month by what the regular feed and the meter trial record at the same time."""
    feeds = [read_table(spark, tables_dir, t) for t in (VIEWING_STATEMENTS, TRIAL_STATEMENTS)]
    return trial.meter_trial_comparison(*[loaders.load_coded_statements(f, TRIAL_START, FEED_END) for f in feeds])


def viewer_age_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-class predictions from the monthly channel mix of the meter trial, with held-out persons marked."""
    inputs = Inputs(spark, tables_dir)
    span = TRIAL_START, FEED_END
    tried = loaders.load_statements(read_table(spark, tables_dir, TRIAL_STATEMENTS), inputs.feeds.viewing_classes,
                                    inputs.feeds.device_classes, *span)
    panel = loaders.load_panel(inputs.feeds.panel, *span)
    viewing = enrichment.enrich_viewing(panel, tried, inputs.channels(), inputs.mapping(), carry=("ETA11",))
    return modeling.viewer_age_model(viewing)


def viewer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment of each person-month by channel mix."""
    return modeling.viewer_segments(_enriched(spark, tables_dir))


def channel_audience_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's weighted minutes per channel from its daily history."""
    daily = audience.channel_daily_share(_enriched(spark, tables_dir))
    return modeling.channel_audience_forecast(daily)
