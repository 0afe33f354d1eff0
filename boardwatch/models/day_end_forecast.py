"""Predict each player's end-of-day adds from the data available at noon."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import (
    calendar_day,
    day_start,
    timestamp_literal,
    whole_seconds,
)
from boardwatch.models.fitting import log_scale, with_estimate
from boardwatch.operators.leaderboards import FEED_DAY_KEYS, PLAYER_DAY_KEYS

MID_MORNING, NOON, EVENING = 9, 12, 20


def day_end_adds_forecast(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict end-of-day adds on or after ``cutoff`` with a model trained on earlier days.

    A day is included only if its feed was polled in the evening; otherwise its total is unknown.
    """
    complete_days = _predict_from_morning(history, cutoff).filter("finished")
    return complete_days.select(
        *PLAYER_DAY_KEYS, "noon_adds", "day_adds", "predicted_adds"
    )


def forecast_day_end(history: DataFrame, as_of: datetime) -> DataFrame:
    """Predict end-of-day adds for the day in progress at ``as_of``. Run at noon or later."""
    history_as_of = history.filter(F.col("time_fetched") <= timestamp_literal(as_of))
    return _predict_from_morning(history_as_of, as_of.date()).select(
        *PLAYER_DAY_KEYS, "noon_adds", "predicted_adds"
    )


def _predict_from_morning(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict end-of-day adds by regressing log growth after noon on morning features."""
    hour, adds = F.col("hour"), F.col("adds")
    seconds_since_midnight = whole_seconds(day_start("time_fetched"), "time_fetched")
    observations = history.withColumns(
        {"date": calendar_day(), "hour": seconds_since_midnight / 3600}
    )

    def when_before(cutoff_hour: int, value: Column) -> Column:
        return F.when(hour < cutoff_hour, value)

    feed_days = observations.groupBy(*FEED_DAY_KEYS).agg(
        (F.max(hour) >= EVENING).alias("finished"),
        F.max(when_before(NOON, hour)).alias("last_morning_poll"),
    )
    examples = (
        observations.filter(F.col("player").isNotNull() & (adds >= 0))
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            F.max(when_before(NOON, adds)).alias("noon_adds"),
            F.max(adds).alias("day_adds"),
            F.min(when_before(NOON, adds)).alias("opening_adds"),
            F.max(when_before(MID_MORNING, adds)).alias("early_adds"),
            F.min(when_before(NOON, hour)).alias("first_seen"),
            F.max(when_before(NOON, hour)).alias("last_seen"),
            F.min(when_before(NOON, F.col("buzz_index"))).alias("best_place"),
        )
        .filter(F.col("noon_adds").isNotNull())
        .join(feed_days, list(FEED_DAY_KEYS))
    )
    smoothed_noon_adds = F.col("noon_adds") + 1.0
    features = [
        log_scale("noon_adds"),
        (F.col("opening_adds") + 1.0) / smoothed_noon_adds,
        (F.coalesce("early_adds", "opening_adds") + 1.0) / smoothed_noon_adds,
        F.col("first_seen"),
        F.col("last_seen"),
        F.col("last_seen") < F.col("last_morning_poll"),
        log_scale("best_place"),
    ]
    log_growth = log_scale("day_adds") - log_scale("noon_adds")
    before_cutoff = F.col("date") < cutoff
    predicted = F.greatest(
        smoothed_noon_adds * F.exp("estimate") - 1, F.col("noon_adds").cast("double")
    )
    scored = with_estimate(
        examples,
        features,
        log_growth,
        train=before_cutoff & F.col("finished"),
        score=~before_cutoff,
    )
    return scored.withColumn("predicted_adds", predicted)
