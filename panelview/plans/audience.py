"""Audience measures over enriched viewing and the panel.

Aggregations run with partial aggregation before each shuffle, so a channel
that holds a large part of all viewing is combined inside every map task
first; distinct-person counts shuffle on (group, person), which spreads a
hot channel over many tasks. Windows only run over already aggregated rows
(one row per day or month and channel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelview.functions.clocks import at_wall_minutes, parse_minutes, wall_minutes
from panelview.functions.codes import person_key
from panelview.functions.days import month_of, parse_day, period_index, year_of
from panelview.functions.measures import OTHER_CHANNEL, parse_weight
from panelview.plans.enrichment import ENRICHED_WITH_SQL
from panelview.session import shared_folder
from panelview.sources.layouts import NEW_LAYOUT_FROM


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"YEAR": year_of("DATA"), "MONTH": month_of("DATA")})


def ratio(num, den):
    """``num / den``, null when the denominator is null or 0."""
    return F.when(den != 0, num / den)


def channel_daily_audience(enriched: DataFrame) -> DataFrame:
    """Per day and channel name (null names grouped together): rows, persons, minutes, weighted minutes."""
    return enriched.groupBy("DATA", "CANALE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("PANEL_PRG").alias("PERSONS"),
        F.sum("DURATA_LIVE").cast("bigint").alias("MINUTES"),
        F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"),
    )


def channel_daily_audience_by_device(enriched: DataFrame) -> DataFrame:
    """Daily weighted minutes per channel and device description since files carry device classes, and those over the internet."""
    year, month = NEW_LAYOUT_FROM
    return enriched.where(F.col("DATA") >= f"{year}{month:02d}01").groupBy(
        "DATA", "CANALE", "DESCRIZIONE_CLASSIFICAZIONE_DEVICE"
    ).agg(
        F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"),
        F.coalesce(F.sum(F.when(F.col("OTT") == "y", F.col("ASCOLTO_SPIEGATO"))), F.lit(0.0)).alias("OTT_WEIGHTED_MINUTES"),
    )


def channel_audience_turnover(panel: DataFrame, enriched: DataFrame) -> DataFrame:
    """Viewers each channel kept, gained and lost since the month before, among people in the panel in both months.

    Each person and channel of a month is also set against the month after,
    so one aggregation sees both months and nothing joins the viewing to itself.
    """
    person = person_key("PANEL", "PRG").alias("PANEL_PRG")
    month = period_index(year_of("DATA"), month_of("DATA"))
    present = panel.select(person, month.alias("P")).where(F.col("PANEL_PRG").isNotNull()).distinct()
    stayed = present.select("PANEL_PRG", F.explode(F.array("P", F.col("P") + 1)).alias("P"))
    stayed = stayed.groupBy("PANEL_PRG", "P").count().where("count = 2").drop("count")
    viewers = enriched.where(
        F.col("PANEL_PRG").isNotNull() & F.col("CANALE").isNotNull() & (F.col("DURATA_LIVE") > 0)
    ).select("CANALE", "PANEL_PRG", month.alias("P")).distinct()
    sides = viewers.select("CANALE", "PANEL_PRG", F.posexplode(F.array("P", F.col("P") + 1)).alias("BEFORE", "P"))
    people = sides.groupBy("CANALE", "PANEL_PRG", "P").agg(F.min("BEFORE").alias("FIRST"), F.max("BEFORE").alias("LAST"))
    return people.join(stayed, ["PANEL_PRG", "P"]).groupBy("P", "CANALE").agg(
        F.count_if(F.col("FIRST") < F.col("LAST")).alias("KEPT"),
        F.count_if(F.col("LAST") == 0).alias("GAINED"),
        F.count_if(F.col("FIRST") == 1).alias("LOST"),
    ).select(
        F.floor(F.col("P") / 12).cast("int").alias("YEAR"), (F.col("P") % 12 + 1).cast("int").alias("MONTH"),
        "CANALE", "KEPT", "GAINED", "LOST",
    )


def channel_sums(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted minutes per ``keys`` plus ``CANALE``, null names included as their own group."""
    return enriched.groupBy(*keys, "CANALE").agg(F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"))


def shares_within(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Each named channel's share of the total of its ``keys`` group (null-name rows count in the total)."""
    total = F.sum("WEIGHTED_MINUTES").over(Window.partitionBy(*keys))
    return (
        sums.withColumn("SHARE", ratio(F.col("WEIGHTED_MINUTES"), total))
        .where(F.col("CANALE").isNotNull())
    )


def channel_daily_share(enriched: DataFrame) -> DataFrame:
    """Each channel's share of the day's weighted minutes."""
    return shares_within(channel_sums(enriched, ["DATA"]), ["DATA"]).select(
        "DATA", "CANALE", "WEIGHTED_MINUTES", "SHARE"
    )


def channel_daily_reach(enriched: DataFrame) -> DataFrame:
    """Persons who watched a channel at least a minute on a day, counted and weighted.

    A person's weight on a day is the largest weight among all their rows of
    that day, whichever channel.
    """
    per_person_channel = enriched.where(F.col("PANEL_PRG").isNotNull()).groupBy("DATA", "PANEL_PRG", "CANALE").agg(
        F.max("FAT_EXP").alias("W"),
        F.max((F.col("DURATA_LIVE") > 0).cast("int")).alias("REACHED"),
    )
    day_weight = F.max("W").over(Window.partitionBy("DATA", "PANEL_PRG"))
    reached = per_person_channel.withColumn("DAY_WEIGHT", day_weight).where(
        (F.col("REACHED") == 1) & F.col("CANALE").isNotNull()
    )
    return reached.groupBy("DATA", "CANALE").agg(
        F.count(F.lit(1)).alias("REACH_PERSONS"),
        F.sum("DAY_WEIGHT").alias("REACH_WEIGHTED"),
    )


def timed_viewings(enriched: DataFrame) -> DataFrame:
    """Viewings with a channel, a start, an end, a weight and a positive duration."""
    return enriched.where(
        F.col("CANALE").isNotNull()
        & F.col("INI_STM_ts").isNotNull()
        & F.col("END_STM_ts").isNotNull()
        & F.col("FAT_EXP").isNotNull()
        & (F.col("DURATA_LIVE") > 0)
    )


def hourly_channel_audience(enriched: DataFrame) -> DataFrame:
    """Weighted minutes per clock hour and channel, splitting viewings at hour boundaries.

    Each viewing is cut into the hours it overlaps (at most duration / 60 + 2
    pieces) and the pieces are summed with partial aggregation.
    """
    v = timed_viewings(enriched).select(
        "CANALE", "FAT_EXP", wall_minutes("INI_STM_ts").alias("FROM"), wall_minutes("END_STM_ts").alias("TO")
    )
    touched = F.sequence(F.floor(F.col("FROM") / 60), F.floor((F.col("TO") - 1) / 60))
    hours = v.withColumn("H", F.explode(touched))
    minutes = F.least("TO", F.col("H") * 60 + 60) - F.greatest("FROM", F.col("H") * 60)
    pieces = hours.select("H", "CANALE", (F.col("FAT_EXP") * minutes / 1000).alias("AMOUNT")).where(F.col("AMOUNT") > 0)
    sums = pieces.groupBy("H", "CANALE").agg(
        F.sum("AMOUNT").alias("WEIGHTED_MINUTES"),
        F.count(F.lit(1)).alias("VIEWINGS"),
    )
    return sums.select(at_wall_minutes(F.col("H") * 60).alias("HOUR"), "CANALE", "WEIGHTED_MINUTES", "VIEWINGS")


def audience_revisions(enriched: DataFrame) -> DataFrame:
    """Weighted minutes per day and channel as known overnight, after a week and in the end.

    ``enriched`` carries PANEL_LANDED and STATEMENT_LANDED; a viewing is known once
    both its rows have landed. Overnight figures close at 00:00 UTC of the second day
    after the broadcast day, the week's at that of the eighth. REVISION is the final
    figure over the overnight one.
    """
    known = F.unix_micros(F.greatest("PANEL_LANDED", "STATEMENT_LANDED"))
    day = F.unix_date(parse_day("DATA")).cast("bigint")

    def minutes(rows):
        return F.coalesce(F.sum(F.when(rows, F.col("ASCOLTO_SPIEGATO"))), F.lit(0.0))

    return enriched.where(F.col("CANALE").isNotNull()).groupBy("DATA", "CANALE").agg(
        minutes(known < (day + 2) * 86_400_000_000).alias("OVERNIGHT_MINUTES"),
        minutes(known < (day + 8) * 86_400_000_000).alias("WEEK_MINUTES"),
        minutes(F.lit(True)).alias("FINAL_MINUTES"),
    ).withColumn("REVISION", ratio(F.col("FINAL_MINUTES"), F.col("OVERNIGHT_MINUTES")))


def household_co_viewing(enriched: DataFrame) -> DataFrame:
    """Minutes watched per day and channel, and those that people of one household watched together.

    ``enriched`` carries PANEL and PRG. One shuffle brings a household's day together.
    There each person's viewings of a channel are cut so that none overlap, and the
    people watching are counted from one start or end to the next. SHARED_SHARE weighs
    each minute by the person's largest weight of the day; people without one don't count.
    """
    person, home = ["DATA", "PANEL", "PRG"], ["DATA", "PANEL", "CANALE"]
    viewings = enriched.where(
        F.col("CANALE").isNotNull() & F.col("INI_STM_ts").isNotNull() & F.col("END_STM_ts").isNotNull()
        & (F.col("DURATA_LIVE") > 0)
    ).select(
        *person, "CANALE", F.col("FAT_EXP").try_cast("decimal(28,10)").alias("W"),
        wall_minutes("INI_STM_ts").cast("bigint").alias("FROM"), wall_minutes("END_STM_ts").cast("bigint").alias("TO"),
    )
    earlier = Window.partitionBy(*person, "CANALE").orderBy("FROM", "TO").rowsBetween(Window.unboundedPreceding, -1)
    pieces = viewings.repartition("DATA", "PANEL").withColumns({
        "W": F.coalesce(F.max("W").over(Window.partitionBy(*person)), F.lit(0)),
        "FROM": F.greatest("FROM", F.max("TO").over(earlier)),
    }).where("FROM < TO")
    changes = pieces.select(*home, F.inline(F.array(
        F.struct(F.col("FROM").alias("AT"), F.lit(1).alias("N"), F.col("W").alias("W")),
        F.struct(F.col("TO").alias("AT"), F.lit(-1).alias("N"), (-F.col("W")).alias("W")),
    ))).groupBy(*home, "AT").agg(F.sum("N").alias("N"), F.sum("W").alias("W"))
    along = Window.partitionBy(*home).orderBy("AT")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    length = F.lead("AT").over(along) - F.col("AT")
    levels = changes.select(
        "DATA", "CANALE", F.sum("N").over(so_far).alias("N"), F.sum("W").over(so_far).cast("double").alias("W"),
        length.alias("LENGTH"),
    ).where("N > 0")
    minutes, weighted, together = F.col("N") * F.col("LENGTH"), F.col("W") * F.col("LENGTH"), F.col("N") > 1
    return levels.groupBy("DATA", "CANALE").agg(
        F.sum(minutes).alias("PERSON_MINUTES"),
        F.sum(F.when(together, minutes).otherwise(0)).alias("SHARED_MINUTES"),
        ratio(F.sum(F.when(together, weighted).otherwise(0.0)), F.sum(weighted)).alias("SHARED_SHARE"),
    )


def campaign_slot_plan(enriched: DataFrame, picks: int = 10) -> DataFrame:
    """The channel-hours of each month that together reach the most people, chosen one after another.

    Each pick reaches the most people whom earlier ones missed; ties go to the
    smaller channel name, then the earlier hour. A person's slots of a month lie in one
    row, so a pick only filters people and counts slots. Picks are a few rows a month.
    """
    shared_folder(enriched.sparkSession)
    month = ["YEAR", "MONTH"]
    viewings = with_year_month(enriched).where(
        F.col("PANEL_PRG").isNotNull() & F.col("CANALE").isNotNull() & F.col("INI_STM_ts").isNotNull()
        & F.col("END_STM_ts").isNotNull() & (F.col("DURATA_LIVE") > 0)
    )
    hours = F.sequence(F.floor(wall_minutes("INI_STM_ts") / 60), F.floor((wall_minutes("END_STM_ts") - 1) / 60))
    slots = viewings.select(*month, "PANEL_PRG", "CANALE", F.explode(hours).alias("H"))
    slot = F.struct("CANALE", F.pmod("H", F.lit(24)).cast("int").alias("HOUR"))
    people = slots.groupBy(*month, "PANEL_PRG").agg(F.collect_set(slot).alias("SLOTS")).drop("PANEL_PRG").checkpoint()
    plan = None
    for pick in range(1, picks + 1):
        missed = people
        if plan is not None:
            taken = plan.groupBy(*month).agg(F.collect_list(F.struct("CANALE", "HOUR")).alias("TAKEN"))
            missed = people.join(F.broadcast(taken), month).where(~F.arrays_overlap("SLOTS", "TAKEN"))
        counts = missed.select(*month, F.inline("SLOTS")).groupBy(*month, "CANALE", "HOUR").agg(F.count("*").alias("N"))
        best = counts.groupBy(*month).agg(F.min(F.struct((-F.col("N")).alias("N"), "CANALE", "HOUR")).alias("BEST"))
        best = best.select(*month, F.lit(pick).alias("PICK"), "BEST.CANALE", "BEST.HOUR", (-F.col("BEST.N")).alias("NEW_PERSONS"))
        plan = (best if plan is None else plan.union(best)).coalesce(1).checkpoint()
    so_far = Window.partitionBy(*month).orderBy("PICK").rowsBetween(Window.unboundedPreceding, 0)
    return plan.withColumn("TOTAL_PERSONS", F.sum("NEW_PERSONS").over(so_far))


def minute_audience(enriched: DataFrame) -> DataFrame:
    """Weighted persons watching each channel in every minute.

    A viewing adds its weight when it starts and takes it off when it ends.
    These changes are summed per channel and minute, added up along each
    channel's day (at most 1,441 rows) and only then spread over minutes. One
    shuffle brings the viewings of a channel's day together, a row for each, and
    all of this happens behind it. Weights are summed as
    decimals, which leaves nothing behind when the last viewer is gone.
    """
    v = timed_viewings(enriched).select(
        "CANALE", "FAT_EXP", wall_minutes("INI_STM_ts").alias("FROM"), wall_minutes("END_STM_ts").alias("TO")
    )
    days = v.withColumn("DAY", F.explode(F.sequence(F.floor(F.col("FROM") / 1440), F.floor((F.col("TO") - 1) / 1440))))
    days = days.repartition("CANALE", "DAY").withColumn("W", F.col("FAT_EXP").try_cast("decimal(28,10)"))
    starts = F.greatest(F.col("FROM").cast("bigint"), F.col("DAY") * 1440)
    ends = F.least(F.col("TO").cast("bigint"), F.col("DAY") * 1440 + 1440)
    changes = days.select("CANALE", "DAY", F.explode(F.array(
        F.struct(starts.alias("AT"), F.col("W").alias("W"), F.lit(1).alias("N")),
        F.struct(ends.alias("AT"), (-F.col("W")).alias("W"), F.lit(-1).alias("N")),
    )).alias("c"))
    summed = changes.groupBy("CANALE", "DAY", F.col("c.AT").alias("AT")).agg(F.sum("c.W").alias("W"), F.sum("c.N").alias("N"))
    along = Window.partitionBy("CANALE", "DAY").orderBy("AT")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    levels = summed.select(
        "CANALE", "AT", F.lead("AT").over(along).alias("NEXT"),
        F.sum("W").over(so_far).cast("double").alias("AUDIENCE"), F.sum("N").over(so_far).alias("VIEWINGS"),
    ).where(F.col("VIEWINGS") > 0)
    minutes = levels.withColumn("M", F.explode(F.sequence("AT", F.col("NEXT") - 1)))
    return minutes.select(at_wall_minutes("M").alias("MINUTE"), "CANALE", "AUDIENCE", "VIEWINGS")


def person_daily_viewing(panel: DataFrame, statements: DataFrame) -> DataFrame:
    """Per panel person, type and day: weight, statements, minutes, channels, weighted minutes.

    Both sides are aggregated to one row per person-day before they meet, so
    the join shuffles person-days, not statements; non-viewers get 0.
    """
    people = panel.where(F.col("PANEL").isNotNull() & F.col("PRG").isNotNull()).groupBy(
        "DATA", "PANEL", "PRG", "TIPO"
    ).agg(F.max(parse_weight("FAT_EXP")).alias("WEIGHT"))
    viewing = statements.where(F.col("DURATA_LIVE").isNotNull()).groupBy("DATA", "PANEL", "PRG").agg(
        F.count(F.lit(1)).alias("STATEMENTS"),
        F.sum(parse_minutes("DURATA_LIVE")).cast("bigint").alias("MINUTES"),
        F.countDistinct("EMITTENTE").alias("CHANNELS"),
    )
    joined = people.join(viewing, ["DATA", "PANEL", "PRG"], "left")
    minutes = F.coalesce("MINUTES", F.lit(0).cast("bigint"))
    return joined.select(
        "DATA", "PANEL", "PRG", "TIPO", "WEIGHT",
        F.coalesce("STATEMENTS", F.lit(0).cast("bigint")).alias("STATEMENTS"),
        minutes.alias("MINUTES"),
        F.coalesce("CHANNELS", F.lit(0).cast("bigint")).alias("CHANNELS"),
        (F.col("WEIGHT") * minutes / 1000).alias("WEIGHTED_MINUTES"),
    )


def daily_viewing_time(person_days: DataFrame) -> DataFrame:
    """Per day over weighted individuals: persons, universe, viewers and weighted average minutes."""
    ind = person_days.where((F.col("TIPO") == "I") & F.col("WEIGHT").isNotNull())
    agg = ind.groupBy("DATA").agg(
        F.count(F.lit(1)).alias("PERSONS"),
        F.sum("WEIGHT").alias("UNIVERSE"),
        F.count_if(F.col("MINUTES") > 0).alias("VIEWERS"),
        F.sum(F.col("WEIGHT") * F.col("MINUTES")).alias("_WM"),
    )
    return agg.select("DATA", "PERSONS", "UNIVERSE", "VIEWERS", ratio(F.col("_WM"), F.col("UNIVERSE")).alias("AVG_MINUTES"))


def audience_by_demographic(enriched: DataFrame) -> DataFrame:
    """Per day, channel, sex and eleven-class age: weighted minutes and distinct persons.

    ``enriched`` must carry ``SESSO`` and ``ETA11`` of the panel row.
    """
    return enriched.groupBy("DATA", "CANALE", "SESSO", "ETA11").agg(
        F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"),
        F.countDistinct("PANEL_PRG").alias("PERSONS"),
    )


def regional_channel_share(enriched: DataFrame) -> DataFrame:
    """Monthly channel shares within each region (``enriched`` carries ``REGIONE``)."""
    keys = ["YEAR", "MONTH", "REGIONE"]
    sums = channel_sums(with_year_month(enriched), keys)
    return shares_within(sums, keys).select(*keys, "CANALE", "WEIGHTED_MINUTES", "SHARE")


def household_daily_viewing(panel: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per household and day: members, guests, viewers, minutes and guest minutes.

    ``enriched`` must carry ``PANEL``, ``PRG`` and ``TIPO`` of the panel row.
    """
    present = panel.where(F.col("PANEL").isNotNull()).select("DATA", "PANEL", "PRG", "TIPO").distinct()
    homes = present.groupBy("DATA", "PANEL").agg(
        F.count_if((F.col("TIPO") == "I") & F.col("PRG").isNotNull()).alias("MEMBERS"),
        F.count_if((F.col("TIPO") == "G") & F.col("PRG").isNotNull()).alias("GUESTS"),
    )
    viewing = enriched.groupBy("DATA", "PANEL").agg(
        F.countDistinct(F.when(F.col("DURATA_LIVE") > 0, F.col("PRG"))).alias("VIEWERS"),
        F.sum("DURATA_LIVE").cast("bigint").alias("MINUTES"),
        F.sum(F.when(F.col("TIPO") == "G", F.col("DURATA_LIVE"))).cast("bigint").alias("GUEST_MINUTES"),
    )
    zero = F.lit(0).cast("bigint")
    return homes.join(viewing, ["DATA", "PANEL"], "left").select(
        "DATA", "PANEL", "MEMBERS", "GUESTS",
        F.coalesce("VIEWERS", zero).alias("VIEWERS"),
        F.coalesce("MINUTES", zero).alias("MINUTES"),
        F.coalesce("GUEST_MINUTES", zero).alias("GUEST_MINUTES"),
    )


def timeshift_share(enriched: DataFrame) -> DataFrame:
    """Per day and channel: live and time-shifted weighted minutes (``enriched`` carries ``TIPO_STM``)."""
    named = enriched.where(F.col("CANALE").isNotNull())
    agg = named.groupBy("DATA", "CANALE").agg(
        F.coalesce(F.sum(F.when(F.col("TIPO_STM") == "L", F.col("ASCOLTO_SPIEGATO"))), F.lit(0.0)).alias("L"),
        F.coalesce(F.sum(F.when(F.col("TIPO_STM") == "V", F.col("ASCOLTO_SPIEGATO"))), F.lit(0.0)).alias("V"),
    )
    return agg.select(
        "DATA", "CANALE",
        F.col("L").alias("LIVE_WEIGHTED_MINUTES"),
        F.col("V").alias("SHIFTED_WEIGHTED_MINUTES"),
        ratio(F.col("V"), F.col("L") + F.col("V")).alias("SHIFTED_SHARE"),
    )


def ott_daily_summary(enriched: DataFrame) -> DataFrame:
    """Per day: rows, OTT rows, OTT weighted minutes and their share of the day."""
    is_ott = F.col("OTT") == "y"
    agg = enriched.groupBy("DATA").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(is_ott).alias("OTT_ROWS"),
        F.coalesce(F.sum(F.when(is_ott, F.col("ASCOLTO_SPIEGATO"))), F.lit(0.0)).alias("OTT_WEIGHTED_MINUTES"),
        F.sum("ASCOLTO_SPIEGATO").alias("_ALL"),
    )
    return agg.select("DATA", "ROWS", "OTT_ROWS", "OTT_WEIGHTED_MINUTES",
                      ratio(F.col("OTT_WEIGHTED_MINUTES"), F.col("_ALL")).alias("OTT_SHARE"))


def top_channels_daily(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` channels by weighted minutes on each day (ties by name)."""
    sums = channel_sums(enriched, ["DATA"]).where(
        F.col("CANALE").isNotNull() & F.col("WEIGHTED_MINUTES").isNotNull()
    )
    order = Window.partitionBy("DATA").orderBy(F.col("WEIGHTED_MINUTES").desc(), F.col("CANALE").asc())
    return (
        sums.withColumn("RANK", F.row_number().over(order))
        .where(F.col("RANK") <= top)
        .select("DATA", "RANK", "CANALE", "WEIGHTED_MINUTES")
    )


def channel_monthly_ranking(enriched: DataFrame) -> DataFrame:
    """Monthly weighted minutes, share of the month and dense rank of every channel."""
    keys = ["YEAR", "MONTH"]
    shares = shares_within(channel_sums(with_year_month(enriched), keys), keys).where(
        F.col("WEIGHTED_MINUTES").isNotNull()
    )
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col("WEIGHTED_MINUTES").desc()))
    return shares.select("YEAR", "MONTH", "CANALE", "WEIGHTED_MINUTES", "SHARE", rank.alias("RANK"))


def channel_share_change(ranking: DataFrame) -> DataFrame:
    """Each channel's monthly share next to its share in the previous calendar month."""
    period = F.col("YEAR") * 12 + F.col("MONTH")
    prev = ranking.select(
        "CANALE", (period + 1).alias("_P"), F.col("SHARE").alias("PREV_SHARE")
    )
    cur = ranking.select("YEAR", "MONTH", "CANALE", "SHARE", period.alias("_P"))
    joined = cur.join(prev, ["CANALE", "_P"], "left")
    return joined.select(
        "YEAR", "MONTH", "CANALE", "SHARE", "PREV_SHARE", (F.col("SHARE") - F.col("PREV_SHARE")).alias("CHANGE")
    )


def unmapped_channel_codes(enriched: DataFrame) -> DataFrame:
    """Monthly viewing of codes that fell back to the catch-all name."""
    other = with_year_month(enriched.where(F.col("CANALE") == OTHER_CHANNEL))
    return other.groupBy("YEAR", "MONTH", "EMITTENTE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum("DURATA_LIVE").cast("bigint").alias("MINUTES"),
        F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"),
    )


def channel_resolution_summary(enriched: DataFrame) -> DataFrame:
    """Monthly rows and weighted minutes by where the channel name came from (``enriched`` carries ``NAME_SOURCE``)."""
    return with_year_month(enriched).groupBy("YEAR", "MONTH", F.col("NAME_SOURCE").alias("SOURCE")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES"),
    )


def reached(enriched: DataFrame) -> DataFrame:
    """Distinct (DATA, CANALE, PANEL_PRG) where a named channel reached a person for at least a minute."""
    return (
        enriched.where(F.col("CANALE").isNotNull() & F.col("PANEL_PRG").isNotNull() & (F.col("DURATA_LIVE") > 0))
        .select("DATA", "CANALE", "PANEL_PRG")
        .distinct()
    )


def reach_frequency(enriched: DataFrame) -> DataFrame:
    """Per month and channel, how many persons watched it on exactly 1, 2, 3, ... days."""
    days = with_year_month(reached(enriched)).groupBy("YEAR", "MONTH", "CANALE", "PANEL_PRG").agg(
        F.count(F.lit(1)).cast("int").alias("DAYS_VIEWED")
    )
    return days.groupBy("YEAR", "MONTH", "CANALE", "DAYS_VIEWED").agg(F.count(F.lit(1)).alias("PERSONS"))


def cumulative_reach(enriched: DataFrame) -> DataFrame:
    """Distinct persons each channel reached from the first of the month up to each day.

    Each person counts on the first day the channel reached them in the month. A
    running sum over the days with any viewing adds those first reaches up.
    """
    first = with_year_month(reached(enriched)).groupBy("YEAR", "MONTH", "CANALE", "PANEL_PRG").agg(
        F.min("DATA").alias("FIRST_DAY")
    )
    new_per_day = first.groupBy("YEAR", "MONTH", "CANALE", "FIRST_DAY").agg(F.count(F.lit(1)).alias("NEW"))
    month = ["YEAR", "MONTH", "CANALE"]
    days = with_year_month(enriched.select("DATA").distinct())
    grid = new_per_day.select(*month).distinct().join(days, ["YEAR", "MONTH"]).select(*month, "DATA", F.lit(0).alias("NEW"))
    daily = new_per_day.withColumnRenamed("FIRST_DAY", "DATA").unionByName(grid).groupBy(*month, "DATA").agg(F.sum("NEW").alias("NEW"))
    so_far = Window.partitionBy(*month).orderBy("DATA").rowsBetween(Window.unboundedPreceding, 0)
    summed = daily.select("DATA", "CANALE", F.sum("NEW").over(so_far).alias("CUMULATIVE_PERSONS"))
    return summed.where(F.col("CUMULATIVE_PERSONS") > 0)


CUBE_DIMENSIONS = ("CANALE", "SESSO", "ETA11", "REGIONE")


def audience_cube(enriched: DataFrame) -> DataFrame:
    """Monthly persons, minutes and weighted minutes by channel, sex, age class and region, with all subtotals.

    ``TOTALS`` names the dimensions that a row sums over, joined by commas (empty: none), which tells
    them from codes that are null in the data. Persons are counted once in each row. One shuffle brings a
    person's month together, and there one of their rows is marked for each set of values that they add
    a person to. Marks add up, so only sums over all persons are copied for the sixteen sets of dimensions.
    """
    keys, person = ["YEAR", "MONTH"], ["YEAR", "MONTH", "PANEL_PRG"]
    dealt = with_year_month(enriched).select(*person, *CUBE_DIMENSIONS, "DURATA_LIVE", "ASCOLTO_SPIEGATO").repartition(*person)
    people = dealt.groupBy(*person, *CUBE_DIMENSIONS).agg(
        F.sum("DURATA_LIVE").alias("MINUTES"), F.sum("ASCOLTO_SPIEGATO").alias("WEIGHTED_MINUTES")
    )
    sets = [[d for i, d in enumerate(CUBE_DIMENSIONS) if chosen >> i & 1] for chosen in range(16)]

    def mark(kept: list[str]) -> Column:
        order = Window.partitionBy(*person, *kept).orderBy(*[d for d in CUBE_DIMENSIONS if d not in kept] or person)
        return (F.col("PANEL_PRG").isNotNull() & (F.row_number().over(order) == 1)).cast("int")

    marked = people.select("*", *[mark(kept).alias(f"_{i}") for i, kept in enumerate(sets)])
    amounts = ["MINUTES", "WEIGHTED_MINUTES"]
    cells = marked.groupBy(*keys, *CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in (*amounts, *[f"_{i}" for i in range(16)])])
    rows = cells.select(*keys, *amounts, F.inline(F.array(*[
        F.struct(
            *[(F.col(d) if d in kept else F.lit(None).cast("string")).alias(d) for d in CUBE_DIMENSIONS],
            F.lit(",".join(d for d in CUBE_DIMENSIONS if d not in kept)).alias("TOTALS"), F.col(f"_{i}").alias("PERSONS"),
        )
        for i, kept in enumerate(sets)
    ])))
    return rows.groupBy(*keys, *CUBE_DIMENSIONS, "TOTALS").agg(*[F.sum(c).alias(c) for c in ("PERSONS", *amounts)])


def viewing_time_deciles(person_days: DataFrame) -> DataFrame:
    """Exact daily decile cut points (1-9) of minutes viewed per panel person.

    Persons are first counted per (day, minutes value), so the ordered window
    runs over distinct values of a day, not over persons.
    """
    values = person_days.groupBy("DATA", "MINUTES").agg(F.count(F.lit(1)).alias("N"))
    day = Window.partitionBy("DATA")
    running = Window.partitionBy("DATA").orderBy("MINUTES").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.select("DATA", "MINUTES", F.sum("N").over(running).alias("CUM"), F.sum("N").over(day).alias("TOTAL"))
    deciles = cum.select("*", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("DECILE"))
    return (
        deciles.where(F.col("CUM") * 10 >= F.col("DECILE") * F.col("TOTAL"))
        .groupBy("DATA", "DECILE")
        .agg(F.min("MINUTES").alias("MINUTES"))
    )


def approx_viewing_time_quantiles(person_days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily viewers and approximate median and 90th percentile of minutes among persons who viewed."""
    viewers = person_days.where(F.col("MINUTES") > 0)
    agg = viewers.groupBy("DATA").agg(
        F.count(F.lit(1)).alias("VIEWERS"),
        F.percentile_approx("MINUTES", [0.5, 0.9], accuracy).alias("Q"),
    )
    return agg.select("DATA", "VIEWERS", F.col("Q")[0].alias("P50"), F.col("Q")[1].alias("P90"))


def approx_channel_monthly_reach(enriched: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate monthly distinct viewers per channel from mergeable sketches (theta).

    A sketch keeps up to 2^``log_size`` hashes. Audiences below that are counted exactly, where a
    sketch of registers could miss one of ten viewers; larger ones have a standard error of 0.8 %.
    """
    rows = with_year_month(
        enriched.where(F.col("CANALE").isNotNull() & F.col("PANEL_PRG").isNotNull() & (F.col("DURATA_LIVE") > 0))
    )
    return rows.groupBy("YEAR", "MONTH", "CANALE").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("PANEL_PRG", log_size)).cast("double").alias("APPROX_PERSONS")
    )


# Reference statements (DuckDB) over the whole span, person types I and G.
def on_enriched_sql(body: str, ctes: str = "") -> str:
    """A statement over the enriched rows ``E`` (and ``EM``, with YEAR and MONTH), plus extra CTEs."""
    extra = f",\n{ctes}" if ctes else ""
    return (
        f"WITH {ENRICHED_WITH_SQL},\nEM AS (SELECT *, CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR, "
        f"CAST(substr(DATA, 5, 2) AS INTEGER) AS MONTH FROM E){extra}\n{body}"
    )


CHANNEL_DAILY_AUDIENCE_SQL = on_enriched_sql("""
SELECT DATA, CANALE, count(*) AS ROWS, count(DISTINCT PANEL_PRG) AS PERSONS,
       CAST(sum(DURATA_LIVE) AS BIGINT) AS MINUTES, sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES
FROM E GROUP BY DATA, CANALE
""")

CHANNEL_DAILY_AUDIENCE_BY_DEVICE_SQL = on_enriched_sql("""
SELECT DATA, CANALE, DESCRIZIONE_CLASSIFICAZIONE_DEVICE, sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES,
       coalesce(sum(ASCOLTO_SPIEGATO) FILTER (OTT = 'y'), 0) AS OTT_WEIGHTED_MINUTES
FROM E WHERE DATA >= '20220501' GROUP BY ALL
""")

CHANNEL_AUDIENCE_TURNOVER_SQL = on_enriched_sql("""
SELECT CAST(N // 12 AS INTEGER) AS YEAR, CAST(N % 12 + 1 AS INTEGER) AS MONTH, CANALE,
       count(*) FILTER (NOW AND BEFORE) AS KEPT, count(*) FILTER (NOT BEFORE) AS GAINED,
       count(*) FILTER (NOT NOW) AS LOST
FROM (SELECT coalesce(A.N, B.N + 1) AS N, coalesce(A.CANALE, B.CANALE) AS CANALE,
             coalesce(A.PANEL_PRG, B.PANEL_PRG) AS PERSON, A.N IS NOT NULL AS NOW, B.N IS NOT NULL AS BEFORE
      FROM V A FULL JOIN V B ON A.CANALE = B.CANALE AND A.PANEL_PRG = B.PANEL_PRG AND A.N = B.N + 1)
WHERE (N, PERSON) IN (SELECT (N, PERSON) FROM IN_PANEL) AND (N - 1, PERSON) IN (SELECT (N, PERSON) FROM IN_PANEL)
GROUP BY N, CANALE
""", """V AS (SELECT DISTINCT YEAR * 12 + MONTH - 1 AS N, CANALE, PANEL_PRG FROM EM
      WHERE CANALE IS NOT NULL AND PANEL_PRG IS NOT NULL AND DURATA_LIVE > 0),
IN_PANEL AS (SELECT DISTINCT CAST(substr(DATA, 1, 4) AS INTEGER) * 12 + CAST(substr(DATA, 5, 2) AS INTEGER) - 1 AS N,
                    PANEL || PRG AS PERSON FROM P WHERE PANEL IS NOT NULL AND PRG IS NOT NULL)""")

CHANNEL_DAILY_SHARE_SQL = on_enriched_sql("""
SELECT G.DATA, G.CANALE, G.W AS WEIGHTED_MINUTES, CASE WHEN T.TOT <> 0 THEN G.W / T.TOT END AS SHARE
FROM (SELECT DATA, CANALE, sum(ASCOLTO_SPIEGATO) AS W FROM E GROUP BY DATA, CANALE) G
JOIN (SELECT DATA, sum(ASCOLTO_SPIEGATO) AS TOT FROM E GROUP BY DATA) T USING (DATA)
WHERE G.CANALE IS NOT NULL
""")

CHANNEL_DAILY_REACH_SQL = on_enriched_sql("""
SELECT R.DATA, R.CANALE, count(*) AS REACH_PERSONS, sum(W.W) AS REACH_WEIGHTED
FROM (SELECT DISTINCT DATA, CANALE, PANEL_PRG FROM E
      WHERE PANEL_PRG IS NOT NULL AND CANALE IS NOT NULL AND DURATA_LIVE > 0) R
JOIN (SELECT DATA, PANEL_PRG, max(FAT_EXP) AS W FROM E WHERE PANEL_PRG IS NOT NULL GROUP BY DATA, PANEL_PRG) W
  USING (DATA, PANEL_PRG)
GROUP BY R.DATA, R.CANALE
""")

_TIMED = "CANALE IS NOT NULL AND INI_STM_ts IS NOT NULL AND END_STM_ts IS NOT NULL AND FAT_EXP IS NOT NULL " \
         "AND DURATA_LIVE > 0"

HOURLY_CHANNEL_AUDIENCE_SQL = on_enriched_sql(f"""
SELECT HOUR, CANALE, sum(AMOUNT) AS WEIGHTED_MINUTES, count(*) AS VIEWINGS FROM (
  SELECT H.HOUR, CANALE,
         FAT_EXP * (epoch(least(END_STM_ts, H.HOUR + INTERVAL 1 HOUR)) - epoch(greatest(INI_STM_ts, H.HOUR))) / 60.0
           / 1000 AS AMOUNT
  FROM (SELECT * FROM E WHERE {_TIMED}) V,
       LATERAL (SELECT unnest(generate_series(date_trunc('hour', V.INI_STM_ts),
                                              date_trunc('hour', V.END_STM_ts - INTERVAL 1 MICROSECOND),
                                              INTERVAL 1 HOUR)) AS HOUR) H
) WHERE AMOUNT > 0 GROUP BY HOUR, CANALE
""")

MINUTE_AUDIENCE_SQL = on_enriched_sql(f"""
SELECT MINUTE, CANALE, sum(FAT_EXP) AS AUDIENCE, count(*) AS VIEWINGS FROM (
  SELECT unnest(generate_series(INI_STM_ts, END_STM_ts - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS MINUTE,
         CANALE, FAT_EXP
  FROM E WHERE {_TIMED}
) GROUP BY MINUTE, CANALE
""")

PERSON_DAILY_VIEWING_SQL = f"""
WITH {ENRICHED_WITH_SQL},
PP AS (SELECT DATA, PANEL, PRG, TIPO, max(TRY_CAST(FAT_EXP AS DOUBLE)) AS WEIGHT FROM P
       WHERE PANEL IS NOT NULL AND PRG IS NOT NULL GROUP BY ALL),
SS AS (SELECT DATA, PANEL, PRG, count(*) AS STATEMENTS,
              CAST(sum(CASE WHEN regexp_full_match(DURATA_LIVE, '-?[0-9]+') THEN TRY_CAST(DURATA_LIVE AS INTEGER) END)
                   AS BIGINT) AS MINUTES,
              count(DISTINCT EMITTENTE) AS CHANNELS
       FROM S WHERE DURATA_LIVE IS NOT NULL GROUP BY ALL),
PDV AS (
  SELECT PP.DATA, PP.PANEL, PP.PRG, PP.TIPO, PP.WEIGHT, coalesce(SS.STATEMENTS, 0) AS STATEMENTS,
         coalesce(SS.MINUTES, 0) AS MINUTES, coalesce(SS.CHANNELS, 0) AS CHANNELS,
         PP.WEIGHT * coalesce(SS.MINUTES, 0) / 1000 AS WEIGHTED_MINUTES
  FROM PP LEFT JOIN SS USING (DATA, PANEL, PRG)
)"""

PERSON_DAILY_VIEWING_ONLY_SQL = PERSON_DAILY_VIEWING_SQL + "\nSELECT * FROM PDV"

DAILY_VIEWING_TIME_SQL = PERSON_DAILY_VIEWING_SQL + """
SELECT DATA, count(*) AS PERSONS, sum(WEIGHT) AS UNIVERSE, count(*) FILTER (WHERE MINUTES > 0) AS VIEWERS,
       CASE WHEN sum(WEIGHT) <> 0 THEN sum(WEIGHT * MINUTES) / sum(WEIGHT) END AS AVG_MINUTES
FROM PDV WHERE TIPO = 'I' AND WEIGHT IS NOT NULL GROUP BY DATA
"""

AUDIENCE_BY_DEMOGRAPHIC_SQL = on_enriched_sql("""
SELECT DATA, CANALE, SESSO, ETA11, sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES, count(DISTINCT PANEL_PRG) AS PERSONS
FROM E GROUP BY DATA, CANALE, SESSO, ETA11
""")

REGIONAL_CHANNEL_SHARE_SQL = on_enriched_sql("""
SELECT G.YEAR, G.MONTH, G.REGIONE, G.CANALE, G.W AS WEIGHTED_MINUTES,
       CASE WHEN T.TOT <> 0 THEN G.W / T.TOT END AS SHARE
FROM (SELECT YEAR, MONTH, REGIONE, CANALE, sum(ASCOLTO_SPIEGATO) AS W FROM EM GROUP BY ALL) G
JOIN (SELECT YEAR, MONTH, REGIONE, sum(ASCOLTO_SPIEGATO) AS TOT FROM EM GROUP BY ALL) T
  ON G.YEAR = T.YEAR AND G.MONTH = T.MONTH AND G.REGIONE IS NOT DISTINCT FROM T.REGIONE
WHERE G.CANALE IS NOT NULL
""")

HOUSEHOLD_DAILY_VIEWING_SQL = on_enriched_sql("""
SELECT H.DATA, H.PANEL, H.MEMBERS, H.GUESTS, coalesce(V.VIEWERS, 0) AS VIEWERS, coalesce(V.MINUTES, 0) AS MINUTES,
       coalesce(V.GUEST_MINUTES, 0) AS GUEST_MINUTES
FROM (SELECT DATA, PANEL, count(DISTINCT CASE WHEN TIPO = 'I' THEN PRG END) AS MEMBERS,
             count(DISTINCT CASE WHEN TIPO = 'G' THEN PRG END) AS GUESTS
      FROM P WHERE PANEL IS NOT NULL GROUP BY DATA, PANEL) H
LEFT JOIN (SELECT DATA, PANEL, count(DISTINCT CASE WHEN DURATA_LIVE > 0 THEN PRG END) AS VIEWERS,
                  CAST(sum(DURATA_LIVE) AS BIGINT) AS MINUTES,
                  CAST(sum(CASE WHEN TIPO = 'G' THEN DURATA_LIVE END) AS BIGINT) AS GUEST_MINUTES
           FROM E GROUP BY DATA, PANEL) V USING (DATA, PANEL)
""")

TIMESHIFT_SHARE_SQL = on_enriched_sql("""
SELECT DATA, CANALE, L AS LIVE_WEIGHTED_MINUTES, V AS SHIFTED_WEIGHTED_MINUTES,
       CASE WHEN L + V <> 0 THEN V / (L + V) END AS SHIFTED_SHARE
FROM (SELECT DATA, CANALE,
             coalesce(sum(CASE WHEN TIPO_STM = 'L' THEN ASCOLTO_SPIEGATO END), 0.0) AS L,
             coalesce(sum(CASE WHEN TIPO_STM = 'V' THEN ASCOLTO_SPIEGATO END), 0.0) AS V
      FROM E WHERE CANALE IS NOT NULL GROUP BY DATA, CANALE)
""")

OTT_DAILY_SUMMARY_SQL = on_enriched_sql("""
SELECT DATA, ROWS, OTT_ROWS, OTT_W AS OTT_WEIGHTED_MINUTES, CASE WHEN ALLW <> 0 THEN OTT_W / ALLW END AS OTT_SHARE
FROM (SELECT DATA, count(*) AS ROWS, count(*) FILTER (WHERE OTT = 'y') AS OTT_ROWS,
             coalesce(sum(CASE WHEN OTT = 'y' THEN ASCOLTO_SPIEGATO END), 0.0) AS OTT_W, sum(ASCOLTO_SPIEGATO) AS ALLW
      FROM E GROUP BY DATA)
""")

TOP_CHANNELS_DAILY_SQL = on_enriched_sql("""
SELECT DATA, CAST(RANK AS INTEGER) AS RANK, CANALE, W AS WEIGHTED_MINUTES FROM (
  SELECT DATA, CANALE, W, row_number() OVER (PARTITION BY DATA ORDER BY W DESC, CANALE ASC) AS RANK
  FROM (SELECT DATA, CANALE, sum(ASCOLTO_SPIEGATO) AS W FROM E WHERE CANALE IS NOT NULL GROUP BY DATA, CANALE)
  WHERE W IS NOT NULL
) WHERE RANK <= 10
""")

_RANKING_BODY = """RK AS (
  SELECT G.YEAR, G.MONTH, G.CANALE, G.W AS WEIGHTED_MINUTES, CASE WHEN T.TOT <> 0 THEN G.W / T.TOT END AS SHARE,
         CAST(dense_rank() OVER (PARTITION BY G.YEAR, G.MONTH ORDER BY G.W DESC) AS INTEGER) AS RANK
  FROM (SELECT YEAR, MONTH, CANALE, sum(ASCOLTO_SPIEGATO) AS W FROM EM WHERE CANALE IS NOT NULL GROUP BY ALL) G
  JOIN (SELECT YEAR, MONTH, sum(ASCOLTO_SPIEGATO) AS TOT FROM EM GROUP BY ALL) T USING (YEAR, MONTH)
  WHERE G.W IS NOT NULL
)"""

CHANNEL_MONTHLY_RANKING_SQL = on_enriched_sql("SELECT * FROM RK", _RANKING_BODY)

CHANNEL_SHARE_CHANGE_SQL = on_enriched_sql("""
SELECT C.YEAR, C.MONTH, C.CANALE, C.SHARE, P.SHARE AS PREV_SHARE, C.SHARE - P.SHARE AS CHANGE
FROM RK C LEFT JOIN RK P ON C.CANALE = P.CANALE AND C.YEAR * 12 + C.MONTH = P.YEAR * 12 + P.MONTH + 1
""", _RANKING_BODY)

UNMAPPED_CHANNEL_CODES_SQL = on_enriched_sql("""
SELECT YEAR, MONTH, EMITTENTE, count(*) AS ROWS, CAST(sum(DURATA_LIVE) AS BIGINT) AS MINUTES,
       sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES
FROM EM WHERE CANALE = 'ALTRO' GROUP BY YEAR, MONTH, EMITTENTE
""")

CHANNEL_RESOLUTION_SUMMARY_SQL = on_enriched_sql("""
SELECT YEAR, MONTH, NAME_SOURCE AS SOURCE, count(*) AS ROWS, sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES
FROM EM GROUP BY YEAR, MONTH, NAME_SOURCE
""")

_REACHED = """RCH AS (SELECT DISTINCT DATA, YEAR, MONTH, CANALE, PANEL_PRG FROM EM
        WHERE CANALE IS NOT NULL AND PANEL_PRG IS NOT NULL AND DURATA_LIVE > 0)"""

REACH_FREQUENCY_SQL = on_enriched_sql("""
SELECT YEAR, MONTH, CANALE, DAYS_VIEWED, count(*) AS PERSONS
FROM (SELECT YEAR, MONTH, CANALE, PANEL_PRG, CAST(count(*) AS INTEGER) AS DAYS_VIEWED FROM RCH GROUP BY ALL)
GROUP BY ALL
""", _REACHED)

CUMULATIVE_REACH_SQL = on_enriched_sql("""
SELECT D.DATA, R.CANALE, count(DISTINCT R.PANEL_PRG) AS CUMULATIVE_PERSONS
FROM (SELECT DISTINCT DATA, YEAR, MONTH FROM EM) D
JOIN RCH R ON R.YEAR = D.YEAR AND R.MONTH = D.MONTH AND R.DATA <= D.DATA
GROUP BY D.DATA, R.CANALE
""", _REACHED)

VIEWING_TIME_DECILES_SQL = PERSON_DAILY_VIEWING_SQL + """
SELECT DATA, CAST(K AS INTEGER) AS DECILE, min(MINUTES) AS MINUTES
FROM (SELECT DATA, MINUTES, count(*) OVER (PARTITION BY DATA ORDER BY MINUTES RANGE UNBOUNDED PRECEDING) AS CUM,
             count(*) OVER (PARTITION BY DATA) AS TOTAL FROM PDV) X,
     range(1, 10) AS K(K)
WHERE CUM * 10 >= K * TOTAL
GROUP BY DATA, K
"""

HOUSEHOLD_CO_VIEWING_SQL = f"""
WITH {ENRICHED_WITH_SQL},
VIEWED AS (SELECT * FROM E WHERE CANALE IS NOT NULL AND INI_STM_ts IS NOT NULL AND END_STM_ts IS NOT NULL AND DURATA_LIVE > 0),
WEIGHTS AS (SELECT DATA, PANEL, PRG, max(FAT_EXP) AS W FROM VIEWED GROUP BY ALL),
WATCHED AS (
  SELECT DISTINCT DATA, CANALE, PANEL, PRG, unnest(range(INI_STM_ts, END_STM_ts, INTERVAL 1 MINUTE)) AS MINUTE_TS FROM VIEWED
),
COUNTED AS (SELECT *, count(*) OVER (PARTITION BY DATA, CANALE, PANEL, MINUTE_TS) AS N FROM WATCHED)
SELECT DATA, CANALE, count(*) AS PERSON_MINUTES, count(*) FILTER (N > 1) AS SHARED_MINUTES,
       CASE WHEN sum(W) <> 0 THEN coalesce(sum(W) FILTER (N > 1), 0) / sum(W) END AS SHARED_SHARE
FROM COUNTED JOIN WEIGHTS USING (DATA, PANEL, PRG) GROUP BY DATA, CANALE
"""

AUDIENCE_CUBE_SQL = on_enriched_sql("""
SELECT CAST(substr(DATA, 1, 4) AS INTEGER) AS YEAR, CAST(substr(DATA, 5, 2) AS INTEGER) AS MONTH, CANALE, SESSO, ETA11, REGIONE,
       concat_ws(',', CASE WHEN grouping(CANALE) = 1 THEN 'CANALE' END, CASE WHEN grouping(SESSO) = 1 THEN 'SESSO' END,
                 CASE WHEN grouping(ETA11) = 1 THEN 'ETA11' END, CASE WHEN grouping(REGIONE) = 1 THEN 'REGIONE' END) AS TOTALS,
       count(DISTINCT PANEL_PRG) AS PERSONS, CAST(sum(DURATA_LIVE) AS BIGINT) AS MINUTES, sum(ASCOLTO_SPIEGATO) AS WEIGHTED_MINUTES
FROM E GROUP BY YEAR, MONTH, CUBE (CANALE, SESSO, ETA11, REGIONE)
""")
