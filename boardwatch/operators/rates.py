"""Compute deltas and rates from each player's cumulative add counter.

A series is the rows for one feed and player; null players are grouped as a single player. Series
continue across midnight and gaps, so a nightly counter reset appears as a negative rate.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions import arithmetic
from boardwatch.functions.names import fold_spelling
from boardwatch.functions.times import (
    calendar_day,
    epoch_micros,
    hour_start,
    timestamp_literal,
    whole_seconds,
)
from boardwatch.operators.sequences import get_last_per_key, with_lag_lead
from boardwatch.operators.skew import build_hot_key_filter
from boardwatch.session import materialize

# Player comes first: sorts compare the first key's prefix fastest, and feed names often share a prefix.
SERIES = ("player", "feed")
SNAPSHOT = ("time_fetched", "feed")
SERIES_ORDER = ("time_fetched", "buzz_index")
ROW_KEY = ("feed", "time_fetched", "buzz_index")
OBSERVATION = (*ROW_KEY, "player", "adds")

# Bit widths of a sort key packed into one long, covering a block of about 100 days and a million ranks.
_TIME_BITS, _PLACE_BITS = 43, 20


def with_player_match_key(rows: DataFrame, collated: bool) -> DataFrame:
    """Copy the original name to ``spelling`` and replace ``player`` with its match key."""
    player = F.col("player")
    match_key = fold_spelling(player) if collated else player
    return rows.withColumns({"spelling": player, "player": match_key})


def with_previous_observation(
    history: DataFrame,
    lookback_rows: DataFrame | None = None,
    carry: Sequence[str] = (),
    max_series_rows: int | None = None,
    longest_series: float = math.inf,
) -> DataFrame:
    """Deduplicate observations and add ``prev_adds`` and ``prev_time_fetched`` within each series.

    ``lookback_rows`` precede ``history`` in their series. They only supply lag values and are not
    returned. ``carry`` lists additional columns to pass through.

    A normal series needs one shuffle, whose sort also makes duplicates adjacent. A series with too
    many duplicates or polls for one task is deduplicated and then partitioned by hour. Passing the
    row count of the ``longest_series``, if known, can skip the scan for hot keys.
    """
    rows = history.select(*OBSERVATION, *carry, F.lit(True).alias("wanted"))
    is_hot = build_hot_key_filter(rows, SERIES, max_series_rows, longest_series)
    if lookback_rows is not None:
        rows = rows.unionByName(
            lookback_rows.select(*OBSERVATION), allowMissingColumns=True
        )

    lag_columns = {"prev_adds": "adds", "prev_time_fetched": "time_fetched"}
    series_window = Window.partitionBy(*SERIES).orderBy(*SERIES_ORDER)
    lag_exprs = {
        name: F.lag(source).over(series_window) for name, source in lag_columns.items()
    }
    is_same_time = F.col("prev_time_fetched").eqNullSafe(F.col("time_fetched"))
    lagged = (
        (rows if is_hot is None else rows.filter(~is_hot))
        .withColumns(
            {**lag_exprs, "prev_place": F.lag("buzz_index").over(series_window)}
        )
        .filter(~is_same_time | (F.col("prev_place") != F.col("buzz_index")))
        .drop("prev_place")
    )
    if is_hot is not None:
        hot_rows = rows.filter(is_hot).distinct()
        hot_lagged = with_lag_lead(
            hot_rows, SERIES, SERIES_ORDER, lag_columns, slice_of=hour_start
        )
        lagged = lagged.unionByName(hot_lagged)
    return lagged.filter("wanted").select(*OBSERVATION, *lag_columns, *carry)


def counter_rates(
    history: DataFrame,
    lookback_rows: DataFrame | None = None,
    carry: Sequence[str] = (),
    longest_series: float = math.inf,
) -> DataFrame:
    """Compute the change in adds, elapsed time and adds per minute for each distinct observation."""
    delta = arithmetic.counter_delta(F.col("adds"), F.col("prev_adds"))
    seconds = whole_seconds("prev_time_fetched", "time_fetched")
    return with_previous_observation(
        history, lookback_rows, carry, longest_series=longest_series
    ).select(
        *OBSERVATION,
        "prev_adds",
        delta.alias("adds_since_last_fetch"),
        arithmetic.pct_change(delta, F.col("adds")).alias("pct_change_from_prev"),
        arithmetic.rate_per_minute(delta, seconds).alias("adds_per_minute"),
        "prev_time_fetched",
        seconds.alias("seconds_since_last_fetch"),
        arithmetic.elapsed_minutes(seconds).alias("minutes_since_last_fetch"),
        *carry,
    )


def compute_rates_since(
    history: DataFrame, first_day: date, places: int, collated: bool = False
) -> DataFrame:
    """Compute rates for each board's top ``places`` ranks from ``first_day`` onward.

    Players are keyed by ``with_player_match_key``. The history is scanned once, and older data is
    reduced to one row per series in the same pass.
    """
    observations = materialize(
        get_observations_with_lookback(history, timestamp_literal(first_day))
    )
    rates = counter_rates(
        with_player_match_key(observations, collated), carry=["spelling"]
    )
    return filter_from_day(rates, first_day).filter(F.col("buzz_index") <= places)


def get_observations_with_lookback(history: DataFrame, since: Column) -> DataFrame:
    """Return distinct observations from ``since`` onward, plus the latest earlier one per series."""
    # Each recent observation gets its own group; the older rows of a series share the null group.
    group_key = F.when(F.col("time_fetched") >= since, F.struct(*SERIES_ORDER))
    rows = history.select(*OBSERVATION, group_key.alias("own"))
    return get_last_per_key(rows, [*SERIES, "own"], SERIES_ORDER).drop("own")


def filter_from_day(history: DataFrame, day: date) -> DataFrame:
    """Return the rows fetched on or after ``day``.

    Spark does not skip Parquet data when filtering on local timestamps, even though the plan shows
    the filter as pushed down. Also filter on ``fetch_date``, when present, for partition pruning.
    """
    if "fetch_date" in history.columns:
        history = history.filter(
            F.col("fetch_date").isNull() | (F.col("fetch_date") >= day)
        )
    return history.filter(F.col("time_fetched") >= timestamp_literal(day))


def last_observations(history: DataFrame) -> DataFrame:
    """Return the latest row of each series."""
    return get_last_per_key(history, SERIES, SERIES_ORDER)


def summarize_series_blocks(history: DataFrame) -> DataFrame:
    """Return the last observation in each block of times and ranks, including each series' latest.

    ``rows`` is the block's row count and ``first_time`` its earliest timestamp. Packing the sort
    key into a single number lets Spark use hash aggregation and avoid a sort.
    """
    block_keys = F.shiftright("_micros", _TIME_BITS), F.shiftright(
        "buzz_index", _PLACE_BITS
    )
    time_offset = F.zeroifnull(F.pmod("_micros", 2**_TIME_BITS))
    rank_offset = F.zeroifnull(F.pmod("buzz_index", 2**_PLACE_BITS))
    return (
        history.withColumn("_micros", epoch_micros("time_fetched"))
        .withColumn("_order", F.shiftleft(time_offset, _PLACE_BITS) + rank_offset)
        .groupBy(*SERIES, *block_keys)
        .agg(
            F.count("*").alias("rows"),
            F.min("time_fetched").alias("first_time"),
            F.max("time_fetched").alias("time_fetched"),
            *(F.max_by(name, "_order").alias(name) for name in ("buzz_index", "adds")),
        )
        .select(*OBSERVATION, "rows", "first_time")
    )


def rate_changes(
    recent_rates: DataFrame,
    latest_rows: DataFrame,
    new_rows: DataFrame,
    first_day: date,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert into a rate table for a batch of ``new_rows``.

    A late-arriving row gets its own rate and corrects the rate of the next row. ``new_rows`` must
    not predate ``first_day``, and ``recent_rates`` holds the table's rows from that day onward.
    Older rows are not needed: each series' last observation before that day is recovered from its
    successor's lag columns or from ``latest_rows``.
    """
    start_time = timestamp_literal(first_day)
    recovered_predecessors = recent_rates.filter(
        F.col("prev_time_fetched") < start_time
    ).withColumns(
        {"time_fetched": F.col("prev_time_fetched"), "adds": F.col("prev_adds")}
    )
    latest_before_start = latest_rows.filter(F.col("time_fetched") < start_time)
    lookback_rows = latest_before_start.unionByName(
        recovered_predecessors.select(*OBSERVATION)
    )
    columns = [*OBSERVATION, *carry]
    observations = recent_rates.select(columns).unionByName(new_rows.select(columns))
    predecessor = F.struct("prev_adds", "prev_time_fetched")
    existing_rates = recent_rates.select(
        *ROW_KEY,
        predecessor.alias("old_predecessor"),
        F.col("adds_per_minute").alias("old_adds_per_minute"),
    )
    action = F.when(F.col("old_predecessor").isNull(), "insert").otherwise("update")
    return (
        counter_rates(observations, lookback_rows, carry)
        .join(existing_rates, list(ROW_KEY), "left")
        .filter(~predecessor.eqNullSafe(F.col("old_predecessor")))
        .withColumn("action", action)
        .drop("old_predecessor")
    )


def counter_resets(rates: DataFrame) -> DataFrame:
    """Summarize nightly counter resets and intraday corrections per feed and day."""
    decrease = -F.col("adds_since_last_fetch")
    is_correction = calendar_day("prev_time_fetched") == calendar_day()
    largest_correction = F.min(
        F.when(
            is_correction, F.struct("adds_since_last_fetch", *SERIES_ORDER, "player")
        )
    )
    return (
        rates.filter(F.col("adds_since_last_fetch") < 0)
        .groupBy("feed", calendar_day().alias("date"))
        .agg(
            F.count_if(~is_correction).alias("resets"),
            F.count_if(is_correction).alias("corrections"),
            F.sum(F.when(is_correction, decrease).otherwise(0)).alias("adds_withdrawn"),
            largest_correction["player"].alias("worst_player"),
            largest_correction["time_fetched"].alias("worst_time"),
        )
    )
