"""Audience models: age class from channel mix, viewer segments, channel audience forecast.

Features are built with DataFrame aggregations (one row per person and
month, a sparse vector of weighted minutes per channel); models are Spark ML
estimators, trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelview.plans.audience import with_year_month
from panelview.session import shared_folder

PERSON_MONTH = ["YEAR", "MONTH", "PANEL_PRG"]


def channel_mix(enriched: DataFrame) -> DataFrame:
    """Per person and month: the channels watched, each repeated by the log of its minutes.

    The channel list feeds a ``CountVectorizer``; a log weight lets long
    viewing count more than zapping while a list never holds more than a
    few entries per channel.
    """
    rows = with_year_month(
        enriched.where(F.col("PANEL_PRG").isNotNull() & F.col("CANALE").isNotNull() & (F.col("DURATA_LIVE") > 0))
    )
    per_channel = rows.groupBy(*PERSON_MONTH, "CANALE").agg(F.sum("DURATA_LIVE").alias("MIN"))
    weight = F.greatest(F.lit(1), F.round(F.log1p("MIN")).cast("int"))
    tokens = per_channel.select(*PERSON_MONTH, F.array_repeat("CANALE", weight).alias("T"))
    return tokens.groupBy(*PERSON_MONTH).agg(F.flatten(F.collect_list("T")).alias("CHANNELS"))


def person_month_labels(enriched_with_age: DataFrame) -> DataFrame:
    """Each person's eleven-class age in a month: the value of their latest row of the month."""
    rows = with_year_month(enriched_with_age.where(F.col("PANEL_PRG").isNotNull() & F.col("ETA11").isNotNull()))
    return rows.groupBy(*PERSON_MONTH).agg(F.max_by("ETA11", "DATA").alias("ETA11"))


def held_out(df: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Marks persons for evaluation by a hash of the person, so a person is never on both sides."""
    return df.withColumn("HELD_OUT", F.pmod(F.xxhash64("PANEL_PRG"), F.lit(1000)) < int(fraction * 1000))


def viewer_age_model(enriched_with_age: DataFrame, min_df: int = 1, max_iter: int = 100,
                     reg: float = 1.0) -> DataFrame:
    """Predict a person's eleven-class age from a month of channel viewing.

    Trains a multinomial logistic regression on persons outside the held-out
    slice and returns predictions for every person-month with the label,
    the prediction, its probability and whether the person was held out. The
    features are kept in a checkpoint, since every fitting step reads them.
    """
    shared_folder(enriched_with_age.sparkSession)
    data = held_out(channel_mix(enriched_with_age).join(person_month_labels(enriched_with_age), PERSON_MONTH)).checkpoint()
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="CHANNELS", outputCol="counts", minDF=min_df),
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        StringIndexer(inputCol="ETA11", outputCol="label", handleInvalid="keep"),
        LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
    ])
    model = pipeline.fit(data.where(~F.col("HELD_OUT")))
    labels = model.stages[2].labels
    scored = model.transform(data)
    predicted = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        *PERSON_MONTH, "ETA11", predicted.alias("PREDICTED_ETA11"),
        F.array_max(vector_to_array("probability")).alias("PROBABILITY"), "HELD_OUT",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy of the predictions on held-out persons, next to always guessing the commonest class."""
    per_class = predictions.where("HELD_OUT").groupBy("ETA11").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_if(F.col("ETA11") == F.col("PREDICTED_ETA11")).alias("HITS")
    )
    return per_class.agg(
        (F.sum("HITS") / F.sum("ROWS")).alias("ACCURACY"),
        (F.max("ROWS") / F.sum("ROWS")).alias("BASELINE"),
        F.sum("ROWS").alias("N"),
    )


def viewer_segments(enriched: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group person-months into ``k`` segments of similar channel mix (KMeans on normalized mixes).

    Returns each person-month with its segment; ``segment_profiles`` names
    the channels that characterise each segment.
    """
    shared_folder(enriched.sparkSession)
    mix = channel_mix(enriched).checkpoint()
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="CHANNELS", outputCol="counts", minDF=1),
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="SEGMENT"),
    ])
    model = pipeline.fit(mix)
    return model.transform(mix).select(*PERSON_MONTH, F.col("SEGMENT").cast("int").alias("SEGMENT"))


def segment_profiles(enriched: DataFrame, segments: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` channels by weighted minutes of each segment and month."""
    rows = with_year_month(enriched).join(segments, PERSON_MONTH)
    sums = rows.groupBy("YEAR", "MONTH", "SEGMENT", "CANALE").agg(F.sum("ASCOLTO_SPIEGATO").alias("W"))
    rank = F.row_number().over(Window.partitionBy("YEAR", "MONTH", "SEGMENT").orderBy(F.col("W").desc(), "CANALE"))
    return sums.withColumn("RANK", rank).where(F.col("RANK") <= top)


def channel_audience_forecast(daily: DataFrame, horizon: int = 7, half_life: float = 2.0) -> DataFrame:
    """Forecast each channel's weighted minutes for the ``horizon`` days after the last day.

    ``daily`` has ``DATA``, ``CANALE`` and ``WEIGHTED_MINUTES``. The forecast
    of a day is the mean of the same weekday over the channel's whole history,
    from its first day on (days without viewing count as 0). A week counts half
    as much as one ``half_life`` weeks later. The daily sums are kept in a checkpoint, since
    every step reads them.
    """
    shared_folder(daily.sparkSession)
    named = daily.where(F.col("CANALE").isNotNull()).select(
        F.to_date("DATA", "yyyyMMdd").alias("D"), "CANALE", F.coalesce("WEIGHTED_MINUTES", F.lit(0.0)).alias("W")
    ).checkpoint()
    last = named.agg(F.max("D")).first()[0]
    if last is None:
        return named.select(F.lit(None).cast("string").alias("DATA"), "CANALE",
                            F.lit(None).cast("double").alias("FORECAST_WEIGHTED_MINUTES")).limit(0)
    last_day = F.lit(last)
    fade = 0.5 ** (1 / half_life)
    age = F.floor(F.datediff(last_day, "D") / 7)
    per_weekday = named.groupBy("CANALE", F.dayofweek("D").alias("DOW")).agg(
        F.sum(F.col("W") * F.pow(F.lit(fade), age)).alias("FADED")
    )
    weeks = F.floor(F.datediff(last_day, F.min("D")) / 7) + 1
    counted = named.groupBy("CANALE").agg(((1 - F.pow(F.lit(fade), weeks)) / (1 - fade)).alias("COUNTED"))
    per_weekday = per_weekday.join(counted, "CANALE").withColumn("FORECAST", F.col("FADED") / F.col("COUNTED"))
    future = named.select("CANALE").distinct().select(
        "CANALE", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon))).alias("D")
    )
    out = future.join(per_weekday, (future["CANALE"] == per_weekday["CANALE"])
                      & (F.dayofweek(future["D"]) == per_weekday["DOW"]), "left")
    return out.select(
        F.date_format("D", "yyyyMMdd").alias("DATA"), future["CANALE"],
        F.coalesce("FORECAST", F.lit(0.0)).alias("FORECAST_WEIGHTED_MINUTES"),
    )
