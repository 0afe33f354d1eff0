"""Predict which players will buzz tomorrow, a day before the alert rule fires."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.models.fitting import log_scale, with_probability
from boardwatch.operators.buzz import is_buzzing
from boardwatch.operators.leaderboards import (
    FEED_DAY_KEYS,
    PLAYER_DAY_KEYS,
    value_at_day_offset,
)
from boardwatch.operators.rates import SERIES, counter_rates
from boardwatch.rules import BuzzRule
from boardwatch.session import materialize


def buzz_forecast(
    history: DataFrame, cutoff: date, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Score each player-day on or after ``cutoff`` with a model trained on earlier rows.

    A day is included only if the feed was polled the next day, so the actual outcome is known.
    """
    labeled = _scores(history, cutoff, rule).dropna(subset="next_date")
    return labeled.select(*PLAYER_DAY_KEYS, "buzzed_next_day", "probability")


def forecast_buzz(
    history: DataFrame, as_of: datetime, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Predict next-day buzz probability for players seen on ``as_of``'s date. Run at end of day."""
    history_as_of = history.filter(F.col("time_fetched") <= timestamp_literal(as_of))
    return _scores(history_as_of, as_of.date(), rule).select(
        *PLAYER_DAY_KEYS, "probability"
    )


def _scores(history: DataFrame, cutoff: date, rule: BuzzRule) -> DataFrame:
    """Score player-days using same-day, previous-day and feed-level activity features."""
    # A duplicate player name in a snapshot gets no rate, so rows with a rate have distinct times.
    rate_time = F.when(F.col("adds_per_minute").isNotNull(), F.col("time_fetched"))
    player_days = materialize(
        counter_rates(history)
        .withColumn("date", calendar_day())
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            (F.count_if(is_buzzing(rule)) > 0).alias("buzzed"),
            log_scale(F.max("adds")).alias("level"),
            log_scale(F.max("adds_per_minute")).alias("peak_rate"),
            log_scale(F.max_by("adds_per_minute", rate_time)).alias("closing_rate"),
            log_scale(F.min("buzz_index")).alias("best_place"),
        )
    )
    feed_days = (
        player_days.groupBy(*FEED_DAY_KEYS)
        .agg(
            F.avg("level").alias("feed_level"),
            F.avg(F.col("buzzed").cast("int")).alias("feed_buzz"),
        )
        .withColumn("next_date", value_at_day_offset("date", 1, ["feed"]))
    )
    lag_lead_columns = {
        "buzzed_next_day": value_at_day_offset("buzzed", 1, SERIES).eqNullSafe(True),
        "buzzed_day_before": value_at_day_offset("buzzed", -1, SERIES).eqNullSafe(True),
        "growth": F.coalesce(
            F.col("level") - value_at_day_offset("level", -1, SERIES), F.lit(0.0)
        ),
    }
    valid_player_days = player_days.filter(F.col("player").isNotNull())
    examples = valid_player_days.withColumns(lag_lead_columns).join(
        feed_days, list(FEED_DAY_KEYS)
    )
    features = (
        "buzzed",
        "buzzed_day_before",
        "level",
        "growth",
        "peak_rate",
        "closing_rate",
        "best_place",
        "feed_level",
        "feed_buzz",
    )
    return with_probability(
        examples,
        [F.col(name) for name in features],
        "buzzed_next_day",
        train=F.col("next_date") < cutoff,
        score=F.col("date") >= cutoff,
    )
