"""Daily and weekly leaderboards.

Every leaderboard first aggregates the history to one row per player and day. Spark then applies the
rank limit before and after the ranking shuffle, so even the largest feed shuffles only its top rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.names import fold_spelling, extract_positions, extract_team
from boardwatch.functions.times import calendar_day, week_start
from boardwatch.operators.rates import SERIES
from boardwatch.operators.sequences import get_last_per_key
from boardwatch.operators.skew import apply_by_key_size, lookup
from boardwatch.session import materialize

DEFAULT_TOP_N = 10
FEED_DAY_KEYS = ("feed", "date")
PLAYER_DAY_KEYS = (*FEED_DAY_KEYS, "player")
PEAK_RATE_COLUMN = "daily_max_adds_per_minute"

# Each log-scale bucket spans about 0.4 percent, so the bigint range needs about 22,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def drop_incomplete_rows(history: DataFrame) -> DataFrame:
    """Drop rows with a null player or add count."""
    return history.filter(F.col("player").isNotNull() & F.col("adds").isNotNull())


def with_rank(
    df: DataFrame,
    metric_col: str,
    within: Sequence[str] = FEED_DAY_KEYS,
    rank_col: str = "daily_rank",
) -> DataFrame:
    """Rank by ``metric_col`` descending, with nulls last. Ties share a rank and leave a gap."""
    rank_window = Window.partitionBy(*within).orderBy(F.desc_nulls_last(metric_col))
    return df.withColumn(rank_col, F.rank().over(rank_window).cast("long"))


def with_skew_aware_rank(
    df: DataFrame,
    metric_col: str,
    within: Sequence[str] = FEED_DAY_KEYS,
    rank_col: str = "daily_rank",
) -> DataFrame:
    """Rank like ``with_rank`` without fully sorting hot keys. Use when no rank filter follows."""
    return apply_by_key_size(
        materialize(df),
        within,
        lambda regular_df: with_rank(regular_df, metric_col, within, rank_col),
        lambda hot_df: _rank_by_bucket_counts(hot_df, metric_col, within, rank_col),
    )


def _rank_by_bucket_counts(
    df: DataFrame, metric_col: str, within: Sequence[str], rank_col: str
) -> DataFrame:
    """Compute rank as 1 + rows in higher buckets + rows with a higher value in the same bucket."""

    def count_rows_above(partition_cols: Sequence[str], order_col: str) -> Column:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc_nulls_last(order_col)
        )
        return F.sum("count").over(rank_window) - F.col("count")

    value = F.col(metric_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucket_key = F.struct(F.struct(*within).alias("group"), bucket.alias("band"))
    keyed = df.withColumn(
        "_tie", F.struct(bucket_key.alias("part"), F.col(metric_col).alias("value"))
    )
    value_counts = keyed.groupBy("_tie").count().select("*", "_tie.*")
    buckets = value_counts.groupBy("part").agg(F.sum("count").alias("count"))
    buckets = buckets.select(
        "part", count_rows_above(["part.group"], "part.band").alias("above")
    )
    rank = F.col("above") + count_rows_above(["part"], "value") + 1
    ranks = value_counts.join(buckets, "part").select("_tie", rank.alias(rank_col))
    return lookup(keyed, ranks, ["_tie"]).drop("_tie")


def top_with_ties(
    df: DataFrame,
    metric_col: str,
    places: int = DEFAULT_TOP_N,
    within: Sequence[str] = FEED_DAY_KEYS,
) -> DataFrame:
    """Return rows with ``daily_rank <= places``. Ties can yield more than ``places`` rows per group."""
    return with_rank(df, metric_col, within).filter(F.col("daily_rank") <= places)


def daily_max_adds(history: DataFrame) -> DataFrame:
    """Return each player's maximum add count per feed and day."""
    dated = history.withColumn("date", calendar_day())
    return dated.groupBy(*PLAYER_DAY_KEYS).agg(F.max("adds").alias("max_adds"))


def daily_max_rate(rates: DataFrame) -> DataFrame:
    """Return each player's maximum rate per feed and day."""
    dated = rates.withColumn("date", calendar_day())
    return dated.groupBy(*PLAYER_DAY_KEYS).agg(
        F.max("adds_per_minute").alias(PEAK_RATE_COLUMN)
    )


def top_daily_adds(history: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each feed's daily leaders by add count."""
    return top_with_ties(daily_max_adds(history), "max_adds", places)


def merge_daily_leaders(
    one: DataFrame, other: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Merge and re-rank two batches' leaders. Peaks never decrease, so no other player can qualify."""
    peaks = (
        one.unionByName(other)
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(F.max("max_adds").alias("max_adds"))
    )
    return top_with_ties(peaks, "max_adds", places)


def top_daily_adds_collated(
    history: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute ``top_daily_adds`` with case- and accent-insensitive matching of player names."""
    peaks = (
        daily_max_adds(history)
        .withColumn("folded", fold_spelling(F.col("player")))
        .groupBy("folded", *FEED_DAY_KEYS)
        .agg(F.min("player").alias("player"), F.max("max_adds").alias("max_adds"))
        .drop("folded")
    )
    return top_with_ties(peaks, "max_adds", places)


def _filter_peak_rate_rows(rates: DataFrame) -> DataFrame:
    """Keep rows whose rate equals one of their series' daily peaks.

    ``is_peak`` flags one row per series and day; ``peak_days`` counts the days peaking at that rate.
    The input is already partitioned by series, so both windows need a sort but no shuffle.
    """
    rank_window = Window.partitionBy(*SERIES, "date").orderBy(F.desc(PEAK_RATE_COLUMN))
    return (
        rates.select(
            *SERIES, "time_fetched", F.col("adds_per_minute").alias(PEAK_RATE_COLUMN)
        )
        .dropna(subset=PEAK_RATE_COLUMN)
        .withColumn("date", calendar_day())
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
        .withColumn(
            "peak_days",
            F.count_if("is_peak").over(Window.partitionBy(*SERIES, PEAK_RATE_COLUMN)),
        )
        .filter("peak_days > 0")
    )


def peak_times(rates: DataFrame) -> DataFrame:
    """Return, once each, the times when a non-null player's rate matched any of their daily peaks."""
    peak_rows = _filter_peak_rate_rows(rates.dropna(subset="player"))
    return peak_rows.select(
        "feed", "player", "time_fetched", PEAK_RATE_COLUMN, "peak_days"
    )


def top_daily_rate(rates: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each feed's daily leaders by peak rate, with every time they had that rate on any day."""
    peak_rows = materialize(_filter_peak_rate_rows(rates))
    peaks = peak_rows.filter("is_peak").select(*PLAYER_DAY_KEYS, PEAK_RATE_COLUMN)
    leaders = top_with_ties(peaks, PEAK_RATE_COLUMN, places)
    matches = lookup(peak_rows.drop("date"), leaders, [*SERIES, PEAK_RATE_COLUMN])
    return matches.select(
        *PLAYER_DAY_KEYS, "time_fetched", PEAK_RATE_COLUMN, "daily_rank"
    )


def top_daily_rate_same_day(rates: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_daily_rate`` rows that fall on the day of the peak, in a single pass."""
    rate = F.col("adds_per_minute")
    peak_rows = materialize(
        rates.withColumn("date", calendar_day())
        .withColumn(
            PEAK_RATE_COLUMN, F.max(rate).over(Window.partitionBy(*SERIES, "date"))
        )
        .filter(rate == F.col(PEAK_RATE_COLUMN))
        .select(*PLAYER_DAY_KEYS, "time_fetched", PEAK_RATE_COLUMN)
    )
    leaders = top_with_ties(
        peak_rows.drop("time_fetched").distinct(), PEAK_RATE_COLUMN, places
    )
    return peak_rows.join(leaders.drop(PEAK_RATE_COLUMN), list(PLAYER_DAY_KEYS))


def leaderboard_streaks(leaders: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days on a leaderboard, to separate sustained interest from spikes."""
    row_number = F.row_number().over(Window.partitionBy(*SERIES).orderBy("date"))
    return (
        leaders.dropna(subset=["player", "max_adds"])
        .withColumn("streak", F.date_sub("date", row_number))
        .groupBy("feed", "player", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.min("daily_rank").alias("best_rank"),
            F.sum("max_adds").alias("total_adds"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def value_at_day_offset(
    value_col: str, days: int, keys: Sequence[str], date_col: str = "date"
) -> Column:
    """Return ``value_col`` exactly ``days`` later (or earlier). Expects one row per key and day."""
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(days, days)
    )
    return F.max(value_col).over(offset_window)


def weekly_leaders(history: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each feed's weekly leaders by summed daily adds, with their previous week's rank."""
    weekly_totals = (
        daily_max_adds(drop_incomplete_rows(history))
        .groupBy("feed", week_start("date").alias("week_start"), "player")
        .agg(F.sum("max_adds").alias("weekly_adds"), F.count("*").alias("days"))
    )
    return (
        with_skew_aware_rank(
            weekly_totals, "weekly_adds", ["feed", "week_start"], "weekly_rank"
        )
        .withColumn(
            "prev_rank", value_at_day_offset("weekly_rank", -7, SERIES, "week_start")
        )
        .filter(F.col("weekly_rank") <= places)
    )


def cross_feed_leaders(history: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the daily leaders across all feeds, with the feed where each had the most adds."""
    top_feed = F.min(F.struct(F.bitwise_not("max_adds"), "feed"))
    totals = (
        daily_max_adds(drop_incomplete_rows(history))
        .groupBy("date", "player")
        .agg(
            F.sum("max_adds").alias("total_adds"),
            F.count("*").alias("feed_count"),
            top_feed["feed"].alias("top_feed"),
        )
    )
    return top_with_ties(totals, "total_adds", places, within=["date"])


def team_position_adds(history: DataFrame) -> DataFrame:
    """Aggregate daily adds across all feeds by team and position, by team, by position and overall.

    Adds are attributed to the player's team at the daily peak and count in full for each position.
    """
    valid_rows = drop_incomplete_rows(history).withColumn("date", calendar_day())
    peaks = get_last_per_key(
        valid_rows.select(
            *PLAYER_DAY_KEYS, "adds", "time_fetched", "buzz_index", "team_position"
        ),
        keys=[*SERIES, "date"],
        order=["adds", "time_fetched", -F.col("buzz_index")],
    )
    positions = extract_positions(F.col("team_position"))
    has_positions = F.size(positions) > 0
    team = F.when(has_positions, extract_team(F.col("team_position"))).otherwise(
        "unknown"
    )
    positions_or_unknown = F.when(has_positions, positions).otherwise(
        F.lit(["unknown"])
    )
    per_position = peaks.select(
        "date",
        "adds",
        team.alias("team"),
        F.posexplode(positions_or_unknown).alias("nth", "position"),
    )
    # A grouping id has a bit set for each column that is rolled up.
    level = F.lit(["team_position", "team", "position", "all"])[
        F.grouping_id().cast("int")
    ]
    grouped_by_position = F.grouping("position") == 0
    deduped_adds = F.when(F.col("nth") == 0, F.col("adds"))
    grouping_sets = [
        ("date", "team", "position"),
        ("date", "team"),
        ("date", "position"),
        ("date",),
    ]
    return (
        per_position.groupingSets(grouping_sets, "date", "team", "position")
        .agg(
            level.alias("level"),
            F.when(grouped_by_position, F.count("adds"))
            .otherwise(F.count(deduped_adds))
            .alias("peaks"),
            F.when(grouped_by_position, F.sum("adds"))
            .otherwise(F.sum(deduped_adds))
            .alias("total_adds"),
        )
        .select("date", "level", "team", "position", "peaks", "total_adds")
    )


def daily_summaries(history: DataFrame) -> DataFrame:
    """Summarize each player's peak counts, best rank and first and last seen times per feed and day."""
    return _aggregate_player_days(
        history.select(
            *SERIES,
            calendar_day().alias("date"),
            F.col("adds").alias("max_adds"),
            F.col("drops").alias("max_drops"),
            F.col("buzz_index").alias("best_buzz_index"),
            F.col("time_fetched").alias("first_seen"),
            F.col("time_fetched").alias("last_seen"),
        )
    )


def merge_daily_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge the daily summaries of two batches. The merge is idempotent."""
    return _aggregate_player_days(one.unionByName(other))


def _aggregate_player_days(df: DataFrame) -> DataFrame:
    agg_funcs = {
        "max_adds": F.max,
        "max_drops": F.max,
        "best_buzz_index": F.min,
        "first_seen": F.min,
        "last_seen": F.max,
    }
    return df.groupBy(*PLAYER_DAY_KEYS).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
