"""Join league listings to the trend feeds they follow, and aggregate listings across leagues.

Many leagues can follow the same trend feed, making it a skewed join key. Joins to trend data
therefore also use the player and a day, to avoid pairing all of a feed's alerts with all its leagues.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.arithmetic import RATE_TYPE
from boardwatch.functions.times import calendar_day
from boardwatch.operators.free_agents import LISTING_ROW_COLUMNS
from boardwatch.operators.leaderboards import (
    DEFAULT_TOP_N,
    value_at_day_offset,
    top_with_ties,
)
from boardwatch.operators.sequences import (
    asof_join,
    get_last_per_key,
    build_poll_sequence,
)
from boardwatch.operators.skew import lookup


def with_trend_feed(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add ``trend_feed``, the feed that the row's league follows, or null if there is none."""
    return lookup(listings, feeds.select("feed", "trend_feed"), ["feed"], "left")


def rename_alert_columns(alerts: DataFrame) -> DataFrame:
    """Select and rename ``buzz_alerts`` columns to avoid collisions with listing columns."""
    return alerts.select(
        F.col("feed").alias("trend_feed"),
        "player",
        F.col("time_fetched").alias("alert_time"),
        "adds_per_minute",
    )


def buzzing_free_agents(
    alerts: DataFrame,
    listings: DataFrame,
    feeds: DataFrame,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each trend alert to its feed's leagues whose latest listing has the player as a free agent."""
    alert_time = F.col("alert_time")
    listed_at = F.col("time_fetched")
    listing_days = F.sequence(
        calendar_day(alert_time - max_age), calendar_day(alert_time)
    )
    alerts_by_day = rename_alert_columns(alerts).withColumn(
        "date", F.explode(listing_days)
    )
    first_row = F.min_by(F.struct("pct_rost", "agent_type"), "row_pos")
    alert_cols = ("alert_time", "player", "trend_feed", "adds_per_minute")
    return (
        with_trend_feed(listings, feeds)
        .withColumn("date", calendar_day())
        .join(alerts_by_day, ["trend_feed", "player", "date"])
        .filter(listed_at.between(alert_time - max_age, alert_time))
        .groupBy("feed", listed_at, *alert_cols)
        .agg(first_row.alias("row"))
        .join(build_poll_sequence(listings), ["feed", "time_fetched"])
        .filter(F.col("next_poll").isNull() | (F.col("next_poll") > alert_time))
        .select(
            F.col("feed").alias("league"),
            *alert_cols,
            listed_at.alias("listed_at"),
            "row.*"
        )
    )


def join_latest_trends(
    candidates: DataFrame,
    rates: DataFrame,
    feeds: DataFrame,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """As-of join each listed candidate to their latest row in the league's trend feed."""
    # A duplicate player name on the same page has the same timestamp as its previous row.
    is_first_on_page = ~F.col("prev_time_fetched").eqNullSafe(F.col("time_fetched"))
    trends = rates.filter(is_first_on_page).select(
        F.col("feed").alias("trend_feed"),
        "player",
        F.col("time_fetched").alias("trend_time"),
        "buzz_index",
        "adds",
        "adds_per_minute",
    )
    listings = with_trend_feed(candidates.select(*LISTING_ROW_COLUMNS), feeds)
    join_keys = ["player", "trend_feed"]
    return asof_join(listings, trends, join_keys, "time_fetched", "trend_time", max_age)


def roster_share_movers(
    listings: DataFrame, days: int = 7, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each day's top free agents by gain in cross-league median roster share over ``days``.

    Shares have one decimal place, so the exact median comes from a histogram of at most 1,001 rows.
    """
    valid_rows = listings.filter(
        F.col("player").isNotNull() & F.col("pct_rost").between(0, 100)
    )
    daily_latest = get_last_per_key(
        valid_rows.select(
            *LISTING_ROW_COLUMNS, "pct_rost", calendar_day().alias("date")
        ),
        keys=["player", "feed", "date"],
        order=["time_fetched", -F.col("row_pos")],
    )
    keys = ["date", "player"]
    running_window = Window.partitionBy(*keys).orderBy("tenths")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = (
        F.min(F.when(F.col("past_half"), F.col("tenths"))).cast("decimal(4,0)") / 10
    )
    gain = F.col("median_pct") - value_at_day_offset("median_pct", -days, ["player"])
    gains = (
        daily_latest.groupBy(
            *keys, F.floor(F.col("pct_rost") * 10 + 0.5).alias("tenths")
        )
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(running_window) >= F.sum("count").over(full_window),
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("leagues"), median.cast(RATE_TYPE).alias("median_pct")
        )
        .withColumn("gain", gain.cast(RATE_TYPE))
        .filter(F.col("gain") > 0)
    )
    return top_with_ties(gains, "gain", places, within=["date"])
