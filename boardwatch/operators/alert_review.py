"""Evaluate past trend alerts: delivery, outcomes and threshold tuning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.operators.buzz import is_buzzing
from boardwatch.operators.leaderboards import (
    PLAYER_DAY_KEYS,
    value_at_day_offset,
    with_skew_aware_rank,
)
from boardwatch.operators.rates import SERIES
from boardwatch.rules import BuzzRule

RULE_GRID = tuple(
    BuzzRule(rank, rate) for rate in (5, 10, 25, 50) for rank in (5, 10, 25)
)


def audit_ledger(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile expected and sent alerts, labeling each as missed, unfounded, repeated or ok."""
    expected = alerts.select(*PLAYER_DAY_KEYS, F.col("time_fetched").alias("due_time"))
    sent = (
        ledger.withColumn("date", calendar_day())
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            F.count_distinct("time_fetched").alias("sends"),
            F.min("time_fetched").alias("first_sent"),
        )
    )
    status = (
        F.when(F.col("due_time").isNull(), "unfounded")
        .when(F.col("sends") == 0, "missed")
        .when(F.col("sends") > 1, "repeated")
        .otherwise("ok")
    )
    joined = expected.join(sent, list(PLAYER_DAY_KEYS), "full")
    return joined.fillna({"sends": 0}).withColumn("status", status)


def sweep_alert_thresholds(
    rates: DataFrame, feeds: DataFrame, rules: Sequence[BuzzRule] = RULE_GRID
) -> DataFrame:
    """Count the alerts and messages each of ``rules`` would have sent for each feed in ``feeds``.

    All rules are evaluated in one pass; rows are exploded by rule only after aggregating to one
    per player and day.
    """
    loosest_rule = BuzzRule(
        max(rule.max_rank for rule in rules), min(rule.min_rate for rule in rules)
    )
    first_times = [
        F.min(F.when(is_buzzing(rule), F.col("time_fetched"))) for rule in rules
    ]
    player_days = (
        rates.filter(F.col("player").isNotNull() & is_buzzing(loosest_rule))
        .groupBy(*SERIES, calendar_day())
        .agg(F.array(*first_times).alias("first_times"))
        .select("feed", "first_times")
    )
    null_times = F.array_repeat(F.lit(None).cast("timestamp_ntz"), len(rules))
    feed_placeholders = (
        feeds.select("feed").distinct().withColumn("first_times", null_times)
    )

    rates_are_integers = all(rule.min_rate == int(rule.min_rate) for rule in rules)
    min_rate = F.lit([rule.min_rate for rule in rules])[F.col("rule")]
    max_rank = F.lit([rule.max_rank for rule in rules])[F.col("rule")]
    return (
        player_days.unionByName(feed_placeholders)
        .select("feed", F.posexplode("first_times").alias("rule", "time_fetched"))
        .groupBy("feed", "rule", "time_fetched")
        .agg(F.count("time_fetched").alias("alerts"))
        .groupBy(
            "feed",
            min_rate.cast("long" if rates_are_integers else "double").alias("min_rate"),
            max_rank.cast("long").alias("max_rank"),
        )
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count_distinct(calendar_day()).alias("alert_days"),
            F.count("time_fetched").alias("messages"),
        )
    )


def get_alert_outcomes(rates: DataFrame, rule: BuzzRule = BuzzRule()) -> DataFrame:
    """Return each alert's outcome: further adds that day, end-of-day rank and next-day adds.

    Alerts are detected within the existing partitioning of ``rates`` to avoid a second shuffle.
    """
    is_alert = F.col("player").isNotNull() & is_buzzing(rule)
    alert = F.struct(
        F.col("time_fetched").alias("alert_time"), F.col("adds").alias("alert_adds")
    )
    post_alert_adds = F.when(
        F.col("time_fetched") >= F.col("alert_time"), F.col("adds")
    )
    player_days = (
        rates.withColumn("date", calendar_day())
        .withColumn(
            "alert",
            F.min(F.when(is_alert, alert)).over(Window.partitionBy(*SERIES, "date")),
        )
        .select("*", "alert.*")
        .groupBy(*PLAYER_DAY_KEYS, "alert_time", "alert_adds")
        .agg(
            (F.max(post_alert_adds) - F.col("alert_adds")).alias("adds_after"),
            F.max("adds").alias("max_adds"),
        )
    )
    return (
        with_skew_aware_rank(player_days, "max_adds")
        .withColumn("next_day_adds", value_at_day_offset("max_adds", 1, SERIES))
        .filter(F.col("alert_time").isNotNull())
        .drop("max_adds")
    )


def buzz_spread(alerts: DataFrame) -> DataFrame:
    """Summarize buzz spread per player-day: the first feed, and when half and all feeds alerted.

    Alerts are pre-aggregated by timestamp, so a player who buzzes in every feed still has at most
    one row per second of the day.
    """
    keys = ["date", "player"]
    time = F.col("time_fetched")
    running_window = Window.partitionBy(*keys).orderBy(time)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spread_flags = {
        "past_half": 2 * F.sum("feeds").over(running_window)
        >= F.sum("feeds").over(full_window),
        "in_first_hour": time <= F.min(time).over(full_window) + timedelta(hours=1),
    }
    return (
        alerts.groupBy(*keys, time)
        .agg(F.count("*").alias("feeds"), F.min("feed").alias("feed"))
        .withColumns(spread_flags)
        .groupBy(*keys)
        .agg(
            F.sum("feeds").alias("feed_count"),
            F.min_by("feed", time).alias("first_feed"),
            F.min(time).alias("first_time"),
            F.min(F.when(F.col("past_half"), time)).alias("half_time"),
            F.max(time).alias("last_time"),
            F.sum(F.when(F.col("in_first_hour"), F.col("feeds"))).alias(
                "feeds_first_hour"
            ),
        )
    )
