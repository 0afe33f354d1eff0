"""Predict how likely each highly rostered free agent is to be picked up by the league's next poll."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal, whole_seconds
from boardwatch.models.fitting import log_scale, with_probability
from boardwatch.operators.free_agents import (
    LISTING_ROW_COLUMNS,
    POLL_KEYS,
    highly_rostered,
)
from boardwatch.operators.leaderboards import with_rank
from boardwatch.operators.sequences import build_poll_sequence
from boardwatch.rules import FreeAgentRule
from boardwatch.session import materialize

# Pseudocounts that smooth the pickup odds and give a prior for leagues with no history.
_PRIOR_GONE, _PRIOR_STAYED = 1, 15


def pickup_forecast(
    listings: DataFrame, cutoff: date, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Score the candidates on or after ``cutoff`` with a model trained on earlier polls.

    A candidate is included only if the league has a later poll, so the actual outcome is known.
    """
    since_cutoff = F.col("time_fetched") >= timestamp_literal(cutoff)
    labeled = _scores(listings, cutoff, since_cutoff, rule).dropna(subset="next_poll")
    return labeled.select(*LISTING_ROW_COLUMNS, "gone", "probability")


def rank_by_pickup_risk(
    listings: DataFrame, as_of: datetime, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Rank candidates by pickup risk in each league's latest poll up to ``as_of``, even if stale."""
    listings_as_of = listings.filter(F.col("time_fetched") <= timestamp_literal(as_of))
    latest_scores = _scores(
        listings_as_of, as_of.date(), F.col("next_poll").isNull(), rule
    )
    candidates = latest_scores.select(*LISTING_ROW_COLUMNS, "pct_rost", "probability")
    return with_rank(candidates, "probability", POLL_KEYS, "urgency_rank")


def _scores(
    listings: DataFrame, cutoff: date, score_filter: Column, rule: FreeAgentRule
) -> DataFrame:
    """Score pickup probability. The strongest feature is the league's pickup rate on earlier days."""
    next_poll_listings = listings.select(
        "feed",
        "player",
        F.col("time_fetched").alias("next_poll"),
        F.lit(True).alias("stayed"),
    ).distinct()
    outcomes = materialize(
        highly_rostered(listings, rule)
        .join(build_poll_sequence(listings), ["feed", "time_fetched"])
        .join(next_poll_listings, ["feed", "player", "next_poll"], "left")
        .withColumns({"gone": F.col("stayed").isNull(), "date": calendar_day()})
    )
    examples = outcomes.join(_league_pickup_log_odds(outcomes), ["feed", "date"])
    features = [
        F.col("league_pace"),
        F.least("pct_rost", F.lit(100.0)),
        F.col("row_pos"),
        F.hour("time_fetched") >= 12,
        log_scale(whole_seconds("prev_poll", "time_fetched") / 3600),
    ]
    return with_probability(
        examples,
        features,
        "gone",
        train=F.col("next_poll") < timestamp_literal(cutoff),
        score=score_filter,
    )


def _league_pickup_log_odds(outcomes: DataFrame) -> DataFrame:
    """Compute pickup log-odds per league and day, using only outcomes known before that day."""
    league_window = Window.partitionBy("feed").orderBy("day")
    preceding_days = league_window.rowsBetween(Window.unboundedPreceding, -1)
    listing_and_outcome_days = F.array_distinct(
        F.array("date", calendar_day("next_poll"))
    )

    def count_preceding(outcome: Column) -> Column:
        daily_count = F.count_if(outcome & (F.col("day") == calendar_day("next_poll")))
        return F.coalesce(F.sum(daily_count).over(preceding_days), F.lit(0))

    gone = F.col("gone")
    odds = (count_preceding(gone) + _PRIOR_GONE) / (
        count_preceding(~gone) + _PRIOR_STAYED
    )
    return (
        outcomes.withColumn("day", F.explode(F.array_compact(listing_and_outcome_days)))
        .groupBy("feed", "day")
        .agg(F.log(odds).alias("league_pace"))
        .withColumnRenamed("day", "date")
    )
