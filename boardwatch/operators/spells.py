"""Find continuous periods (spells) in which a player is top ranked, on a team, available or buzzing."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import timestamp_literal
from boardwatch.operators.buzz import is_buzzing
from boardwatch.operators.rates import SERIES
from boardwatch.operators.sequences import (
    merge_runs,
    build_poll_sequence,
    with_preceding_aggregate,
    with_lag_lead,
)
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import materialize

MAX_EPISODE_GAP = timedelta(minutes=150)


def _to_intervals(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(["first_time", "last_time"], F.col("time_fetched"))
    )


def _find_presence_spells(
    player_rows: DataFrame,
    polls: DataFrame,
    measure: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Find runs of consecutive ``polls`` in which a player appears in ``player_rows``.

    Each run has ``measure`` aggregated by ``agg_func`` (min or max), its poll count and the
    ``next_poll`` after it ends.
    """
    observations = (
        player_rows.filter(F.col("player").isNotNull())
        .groupBy(*SERIES, "time_fetched")
        .agg(agg_func(measure).alias(measure))
        .join(build_poll_sequence(polls), ["feed", "time_fetched"])
    )
    return merge_runs(
        _to_intervals(observations).withColumn("polls", F.lit(1)),
        keys=SERIES,
        continues=lambda prev: prev("next_poll") == F.col("first_time"),
        measures={
            "polls": F.sum("polls"),
            measure: agg_func(measure),
            "next_poll": F.max_by("next_poll", "last_time"),
        },
    ).select("feed", "player", "first_time", "last_time", "polls", measure, "next_poll")


def find_top_rank_spells(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each continuous period that a player spent in a board's ``top_n`` ranks."""
    top_ranked = history.filter(F.col("buzz_index") <= top_n)
    spells = _find_presence_spells(top_ranked, history, "buzz_index", F.min)
    return spells.withColumnsRenamed(
        {"buzz_index": "best_buzz_index", "next_poll": "left_at"}
    )


def availability_spells(
    listings: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Find continuous periods in a league's listing where a player's roster share reached ``rule.min_share``."""
    roster_shares = listings.withColumn(
        "max_pct_rost", F.when(~F.isnan("pct_rost"), F.col("pct_rost"))
    )
    return (
        _find_presence_spells(roster_shares, listings, "max_pct_rost", F.max)
        .filter(F.col("max_pct_rost") >= rule.min_share)
        .withColumnRenamed("next_poll", "gone_at")
    )


def build_team_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team and position per feed."""
    observations = (
        history.dropna(subset=["player", "team_position"])
        .groupBy("time_fetched", *SERIES)
        .agg(F.min_by("team_position", "buzz_index").alias("team_position"))
    )
    runs = merge_runs(
        _to_intervals(observations).withColumn("observations", F.lit(1)),
        keys=SERIES,
        continues=lambda prev: prev("team_position") == F.col("team_position"),
        measures={
            "team_position": F.min("team_position"),
            "observations": F.sum("observations"),
        },
    )
    runs = with_preceding_aggregate(
        materialize(runs), SERIES, "first_time", "before", F.sum, F.lit(1)
    )
    runs = with_lag_lead(
        runs, SERIES, ["first_time"], following={"valid_to": "first_time"}
    )
    return runs.select(
        "feed",
        "player",
        (F.coalesce("before", F.lit(0)) + 1).alias("version"),
        "team_position",
        F.col("first_time").alias("valid_from"),
        "valid_to",
        "observations",
    )


def sessionize_buzz_episodes(
    rates: DataFrame,
    existing_episodes: DataFrame | None = None,
    rule: BuzzRule = BuzzRule(),
    max_gap: timedelta = MAX_EPISODE_GAP,
) -> DataFrame:
    """Sessionize each player's buzzing rows into episodes with gaps of at most ``max_gap``.

    The result includes ``existing_episodes``, extended where new rows continue them.
    """
    intervals = _to_intervals(
        rates.filter(F.col("player").isNotNull() & is_buzzing(rule))
    ).select(
        "feed",
        "player",
        "first_time",
        "last_time",
        F.lit(1).alias("observations"),
        F.col("adds_per_minute").alias("peak_apm"),
    )
    return merge_runs(
        (
            intervals
            if existing_episodes is None
            else intervals.unionByName(existing_episodes)
        ),
        keys=SERIES,
        continues=lambda prev: F.col("first_time") <= prev("last_time") + max_gap,
        measures={"observations": F.sum("observations"), "peak_apm": F.max("peak_apm")},
    ).select(*intervals.columns)


def find_feed_gaps(polls: DataFrame, as_of: datetime, max_gap: timedelta) -> DataFrame:
    """Find polling gaps longer than ``max_gap`` in each feed, measuring ongoing gaps up to ``as_of``."""
    return (
        build_poll_sequence(polls)
        .filter(
            F.coalesce("next_poll", timestamp_literal(as_of))
            > F.col("time_fetched") + max_gap
        )
        .withColumnsRenamed({"time_fetched": "last_poll", "next_poll": "resumed_at"})
        .drop("prev_poll")
    )
