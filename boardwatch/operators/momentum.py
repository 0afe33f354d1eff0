"""Momentum metrics that are less noisy than the rate between consecutive polls."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardwatch.functions.times import (
    calendar_day,
    epoch_micros,
    seconds_between,
    hour_start,
    to_microseconds,
    period_number,
)
from boardwatch.operators.leaderboards import drop_incomplete_rows, daily_max_adds
from boardwatch.operators.rates import SERIES

# Smoothing is computed in periods of this many half-lives. After _LOOKBACK_PERIODS periods a weight
# underflows to zero as a double, so omitting older periods does not affect the result.
_HALF_LIVES_PER_PERIOD = 48
_LOOKBACK_PERIODS = 24
_PERIOD_KEYS = [*SERIES, "period"]


def hourly_adds(history: DataFrame) -> DataFrame:
    """Compute adds gained per hour from the daily running maximum, ignoring counter decreases."""
    hourly_peaks = (
        drop_incomplete_rows(history)
        .groupBy("feed", "player", hour_start("time_fetched").alias("hour_start"))
        .agg(F.max("adds").alias("adds"))
    )
    day_window = Window.partitionBy(*SERIES, calendar_day("hour_start")).orderBy(
        "hour_start"
    )
    running_max = F.max("adds").over(
        day_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_max = F.max("adds").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gain = running_max - F.coalesce(previous_max, F.lit(0))
    return hourly_peaks.withColumns(
        {"adds_so_far": running_max, "adds_gained": gain}
    ).drop("adds")


def rolling_rate(
    history: DataFrame, lookback: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Compute adds per minute since the player's earliest same-day observation within ``lookback``.

    A sliding frame has a per-row cost proportional to the frame size. Instead, each observation
    emits a probe row at the start of its lookback window, and a single pass in descending time
    order backfills each probe from the next observation.
    """
    keys = [*SERIES, "date"]
    observations = (
        drop_incomplete_rows(history)
        .groupBy(*SERIES, "time_fetched")
        .agg(F.min_by("adds", "buzz_index").alias("adds"))
        .withColumn("date", calendar_day())
        .withColumn(
            "nth",
            F.row_number().over(Window.partitionBy(*keys).orderBy("time_fetched")),
        )
    )
    time_fetched = F.col("time_fetched")
    is_probe = F.col("probe")
    backfill_window = (
        Window.partitionBy(*keys)
        .orderBy(
            F.when(is_probe, time_fetched - lookback).otherwise(time_fetched).desc(),
            is_probe,
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_cols = {
        f"base_{name}": F.last(F.when(~is_probe, value), ignorenulls=True).over(
            backfill_window
        )
        for name, value in {
            "time": time_fetched,
            "adds": F.col("adds"),
            "nth": F.col("nth"),
        }.items()
    }
    elapsed_minutes = seconds_between("base_time", time_fetched).cast("double") / 60
    return (
        observations.withColumn("probe", F.explode(F.lit([False, True])))
        .withColumns(base_cols)
        .filter(is_probe)
        .select(
            "feed",
            "player",
            "time_fetched",
            "adds",
            (F.col("nth") - F.col("base_nth") + 1).cast("long").alias("observations"),
            "base_time",
            F.try_divide(F.col("adds") - F.col("base_adds"), elapsed_minutes).alias(
                "rolling_apm"
            ),
        )
    )


def smoothed_rates(
    rates: DataFrame,
    half_life: timedelta = timedelta(hours=1),
    floor: float = 1e-6,
    is_long: Column | bool = True,
) -> DataFrame:
    """Exponentially smooth each player's non-negative rates over irregular poll intervals.

    A row's value is ``w * previous + (1 - w) * rate``, where ``w`` halves with every ``half_life``
    since the previous row. The recurrence expands to a sum of one decayed term per earlier row, so
    it is computed as a running sum within each period plus a carryover from earlier ones (``start``).

    ``is_long`` flags series that may be too large for one task; these are partitioned by period.
    The rest are processed by series, which needs no shuffle directly after ``counter_rates``.
    """
    period_length = half_life * _HALF_LIVES_PER_PERIOD

    # ``age`` is the number of half-lives since the period began.
    valid_rates = (
        rates.filter(
            F.isnotnull("feed")
            & F.isnotnull("player")
            & (F.col("adds_per_minute") >= 0)
        )
        .select(*SERIES, "time_fetched", "adds_per_minute")
        .withColumn("period", period_number("time_fetched", period_length))
        .withColumn(
            "age",
            F.pmod(epoch_micros("time_fetched"), to_microseconds(period_length))
            / to_microseconds(half_life),
        )
    )

    def smooth(terms: DataFrame) -> DataFrame:
        running_window = _period_window().rowsBetween(Window.unboundedPreceding, 0)
        smoothed = F.sum(F.coalesce("term", "start")).over(running_window) * F.pow(
            0.5, "age"
        )
        return terms.select(
            "feed",
            "player",
            "time_fetched",
            "adds_per_minute",
            F.when(smoothed < floor, 0.0).otherwise(smoothed).alias("smoothed_apm"),
        )

    if isinstance(is_long, bool):
        return smooth(
            _compute_terms_by_period(valid_rates)
            if is_long
            else _compute_terms_by_series(valid_rates)
        )
    short_series = smooth(_compute_terms_by_series(valid_rates.filter(~is_long)))
    return short_series.unionByName(
        smooth(_compute_terms_by_period(valid_rates.filter(is_long)))
    )


def _period_window() -> WindowSpec:
    return Window.partitionBy(*_PERIOD_KEYS).orderBy("time_fetched")


def _sum_of_terms() -> Column:
    return F.sum(F.coalesce("term", F.lit(0.0)))


def _weighted_term(rate_col: str, age_col: str, previous_age: Column) -> Column:
    """Return a row's contribution to later smoothed values, scaled to the start of its period."""
    weight = -F.expm1((previous_age - F.col(age_col)) * math.log(2))
    return F.col(rate_col).cast("double") * weight * F.pow(2.0, age_col)


def _boundary_term(
    first_rate_col: str, first_age_col: str, last_age_col: str, window: WindowSpec
) -> Column:
    """Return the term for a row whose predecessor may be in an earlier period, at ``last_age_col``."""
    periods_apart = F.col("period") - F.lag("period").over(window)
    previous_age = (
        F.lag(last_age_col).over(window) - periods_apart * _HALF_LIVES_PER_PERIOD
    )
    # Treat the gap before a series' first row as infinite, so its rate gets full weight.
    return _weighted_term(
        first_rate_col, first_age_col, F.coalesce(previous_age, F.lit(-math.inf))
    )


def _with_carryover(df: DataFrame) -> DataFrame:
    """Add ``start``: the ``opening`` term plus the decayed totals of earlier periods.

    Expects one row per period with a non-null ``rest``.
    """
    period = F.col("period")
    lookback_window = (
        Window.partitionBy(*SERIES).orderBy(period).rangeBetween(-_LOOKBACK_PERIODS, -1)
    )
    total = (F.col("opening") + F.col("rest")).alias("total")
    totals = F.collect_list(F.when(F.isnotnull("rest"), F.struct(period, total)))
    start_value = F.aggregate(
        "earlier",
        F.col("opening"),
        lambda acc, prior: acc
        + prior["total"]
        * F.pow(0.5, (period - prior["period"]) * _HALF_LIVES_PER_PERIOD),
    )
    return df.withColumn("earlier", totals.over(lookback_window)).withColumn(
        "start", start_value
    )


def _compute_terms_by_series(df: DataFrame) -> DataFrame:
    """Compute ``start`` for each period's first row and ``term`` for the others, in a single sort."""
    series_window = Window.partitionBy(*SERIES).orderBy("period", "time_fetched")
    full_period_window = _period_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_cols = {
        "opening": _boundary_term("adds_per_minute", "age", "age", series_window),
        "same_period": F.lag("period").over(series_window) == F.col("period"),
    }
    return _with_carryover(
        df.withColumns(lag_cols)
        .withColumn("term", F.when(F.col("same_period"), F.col("opening")))
        .withColumn(
            "rest", F.when(F.isnull("term"), _sum_of_terms().over(full_period_window))
        )
    )


def _compute_terms_by_period(df: DataFrame) -> DataFrame:
    """Compute ``start`` and ``term`` for series of any length.

    Only one aggregated row per period is shuffled by series.
    """
    previous_age = F.lag("age").over(_period_window())
    df = df.withColumn("term", _weighted_term("adds_per_minute", "age", previous_age))
    series_window = Window.partitionBy(*SERIES).orderBy("period")
    periods = (
        df.groupBy(*_PERIOD_KEYS)
        .agg(
            F.min("age").alias("first_age"),
            F.max("age").alias("last_age"),
            F.min_by(F.col("adds_per_minute").cast("double"), "time_fetched").alias(
                "first_rate"
            ),
            _sum_of_terms().alias("rest"),
        )
        .withColumn(
            "opening",
            _boundary_term("first_rate", "first_age", "last_age", series_window),
        )
    )
    return df.join(
        _with_carryover(periods).select(*_PERIOD_KEYS, "start"), _PERIOD_KEYS
    )


def unusual_add_days(
    history: DataFrame,
    lookback_days: int = 14,
    min_days: int = 3,
    min_z_score: float = 3,
) -> DataFrame:
    """Find days when a player's adds are a high outlier, by z-score, against their trailing baseline."""
    series_window = Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))
    baseline_window = series_window.rangeBetween(-lookback_days, -1)
    baseline_cols = {
        "baseline_days": F.count("max_adds").over(baseline_window),
        "baseline_mean": F.avg("max_adds").over(baseline_window),
        "baseline_sd": F.stddev_samp("max_adds").over(baseline_window),
    }
    z_score = F.try_divide(
        F.col("max_adds") - F.col("baseline_mean"), F.col("baseline_sd")
    )
    return (
        daily_max_adds(drop_incomplete_rows(history))
        .withColumns(baseline_cols)
        .select(
            "feed",
            "player",
            "date",
            "max_adds",
            *baseline_cols,
            z_score.alias("z_score"),
        )
        .filter(
            (F.col("baseline_days") >= min_days)
            & (F.round("z_score", 6) >= min_z_score)
        )
    )
