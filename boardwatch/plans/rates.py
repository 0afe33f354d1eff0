"""Queries that compute deltas and rates from the add counters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardwatch.functions.times import calendar_day
from boardwatch.operators import momentum, rates
from boardwatch.operators.rates import OBSERVATION, SERIES
from boardwatch.operators.skew import sized_keys
from boardwatch.sources.inputs import HISTORY

# Default as-of timestamp. Reports never read the system clock, so reruns are deterministic.
AS_OF = datetime(2024, 1, 15, 23, 59, 59)


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides integers exactly, rounding half away from zero to two decimals."""
    magnitude = f"(200 * abs(({dividend})::HUGEINT) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return (
        f"((sign({dividend}) * sign({divisor}) * ({magnitude})) * 0.01)::DECIMAL(20, 2)"
    )


def history_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter rates over the stored history, the input to most trend queries."""
    return rates.counter_rates(HISTORY.read(spark, data_dir))


HISTORY_SCAN_SQL = "SELECT * FROM trend_snapshots"


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history with its declared schema and register it as the temp view ``history``."""
    HISTORY.read(spark, data_dir).createOrReplaceTempView("history")
    return spark.table("history")


PREVIOUS_OBSERVATION_SQL = """
SELECT feed, time_fetched, buzz_index, player, adds,
       lag(adds) OVER series AS prev_adds, lag(time_fetched) OVER series AS prev_time_fetched
FROM (SELECT DISTINCT * FROM trend_snapshots)
WINDOW series AS (PARTITION BY feed, player ORDER BY time_fetched, buzz_index)
"""


def previous_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the player's previous add count and fetch time."""
    return rates.with_previous_observation(HISTORY.read(spark, data_dir))


COUNTER_RATES_SQL = f"""
SELECT feed, time_fetched, buzz_index, player, adds, prev_adds, delta AS adds_since_last_fetch,
       {_rounded_division_sql("100 * delta", "adds")} AS pct_change_from_prev,
       {_rounded_division_sql("100 * delta", "(100 * minutes)::BIGINT")} AS adds_per_minute,
       prev_time_fetched, seconds AS seconds_since_last_fetch, minutes AS minutes_since_last_fetch
FROM (
    SELECT *, adds - prev_adds AS delta,
           date_sub('second', prev_time_fetched, time_fetched) AS seconds,
           {_rounded_division_sql("seconds", "60")} AS minutes
    FROM ({PREVIOUS_OBSERVATION_SQL})
)
"""


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add deltas and adds per minute, and register the temp view ``counter_rates``."""
    history_rates(spark, data_dir).createOrReplaceTempView("counter_rates")
    return spark.table("counter_rates")


_OBSERVATION_COLUMNS = ", ".join(OBSERVATION)

COUNTER_DELTA_SQL = f"""
SELECT {_OBSERVATION_COLUMNS}, adds_since_last_fetch FROM ({COUNTER_RATES_SQL})
"""


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in adds between each observation and the player's previous one."""
    return history_rates(spark, data_dir).select(*OBSERVATION, "adds_since_last_fetch")


PCT_CHANGE_SQL = (
    f"SELECT {_OBSERVATION_COLUMNS}, pct_change_from_prev FROM ({COUNTER_RATES_SQL})"
)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's add delta as a percentage of its current add count."""
    return history_rates(spark, data_dir).select(*OBSERVATION, "pct_change_from_prev")


ELAPSED_TIME_SQL = f"""
SELECT {_OBSERVATION_COLUMNS}, seconds_since_last_fetch, minutes_since_last_fetch
FROM ({COUNTER_RATES_SQL})
"""


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds and minutes between each observation and the player's previous one."""
    elapsed_cols = ("seconds_since_last_fetch", "minutes_since_last_fetch")
    return history_rates(spark, data_dir).select(*OBSERVATION, *elapsed_cols)


RATE_PER_MINUTE_SQL = (
    f"SELECT {_OBSERVATION_COLUMNS}, adds_per_minute FROM ({COUNTER_RATES_SQL})"
)


def rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adds per minute for each observation."""
    return history_rates(spark, data_dir).select(*OBSERVATION, "adds_per_minute")


POLL_DAYS_SQL = f"""
SELECT DISTINCT feed, time_fetched, time_fetched::DATE AS date, date = '{AS_OF.date()}' AS is_today
FROM trend_snapshots
"""


def poll_days(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each stored poll's calendar date and whether it matches the ``as_of`` date."""
    polls = HISTORY.read(spark, data_dir).select("feed", "time_fetched").distinct()
    return polls.withColumns(
        {"date": calendar_day(), "is_today": calendar_day() == as_of.date()}
    )


COUNTER_RESETS_SQL = f"""
SELECT feed, time_fetched::DATE AS date,
       count(*) FILTER (NOT same_day) AS resets, count(*) FILTER (same_day) AS corrections,
       coalesce(sum(fall) FILTER (same_day), 0)::BIGINT AS adds_withdrawn,
       first(player ORDER BY fall DESC, time_fetched, buzz_index) FILTER (same_day) AS worst_player,
       first(time_fetched ORDER BY fall DESC, time_fetched) FILTER (same_day) AS worst_time
FROM (
    SELECT *, -adds_since_last_fetch AS fall,
           prev_time_fetched::DATE = time_fetched::DATE AS same_day
    FROM ({COUNTER_RATES_SQL})
)
WHERE fall > 0 GROUP BY ALL
"""


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negative deltas per feed and day as nightly resets or intraday corrections."""
    return rates.counter_resets(history_rates(spark, data_dir))


COUNTED_ROWS_SQL = (
    "SELECT * FROM trend_snapshots WHERE player IS NOT NULL AND adds IS NOT NULL"
)

HOURLY_ADDS_SQL = f"""
WITH hours AS (
    SELECT feed, player, date_trunc('hour', time_fetched) AS hour_start, max(adds) AS adds
    FROM ({COUNTED_ROWS_SQL}) GROUP BY ALL
), running AS (
    SELECT feed, player, hour_start, max(adds) OVER one_day AS adds_so_far FROM hours
    WINDOW one_day AS (PARTITION BY feed, player, hour_start::DATE ORDER BY hour_start)
)
SELECT *, adds_so_far - lag(adds_so_far, 1, 0) OVER (
              PARTITION BY feed, player, hour_start::DATE ORDER BY hour_start) AS adds_gained
FROM running
"""


def hourly_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's adds gained per hour, ignoring nightly resets and counter decreases."""
    return momentum.hourly_adds(HISTORY.read(spark, data_dir))


ROLLING_RATE_SQL = f"""
SELECT feed, player, time_fetched, adds,
       count(*) OVER span AS observations, min(time_fetched) OVER span AS base_time,
       (adds - first(adds) OVER span)
           / nullif((epoch_us(time_fetched) - epoch_us(base_time)) / 6e7, 0) AS rolling_apm
FROM (
    SELECT feed, player, time_fetched, arg_min(adds, buzz_index) AS adds
    FROM ({COUNTED_ROWS_SQL}) GROUP BY ALL
)
WINDOW span AS (PARTITION BY feed, player, time_fetched::DATE ORDER BY time_fetched
                RANGE BETWEEN INTERVAL 180 MINUTES PRECEDING AND CURRENT ROW)
"""


def rolling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adds per minute over a rolling 3-hour window, comparable across polling intervals."""
    return momentum.rolling_rate(HISTORY.read(spark, data_dir))


SMOOTHED_RATES_SQL = f"""
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT feed, player, time_fetched, adds_per_minute, row_number() OVER series AS nth,
           pow(0.5, (epoch_us(time_fetched) - epoch_us(lag(time_fetched) OVER series)) / 36e8) AS w
    FROM ({COUNTER_RATES_SQL}) WHERE player IS NOT NULL AND adds_per_minute >= 0
    WINDOW series AS (PARTITION BY feed, player ORDER BY time_fetched)
), smoothed AS (
    SELECT *, adds_per_minute::DOUBLE AS level FROM kept WHERE nth = 1
    UNION ALL
    SELECT k.*, k.w * s.level + (1 - k.w) * k.adds_per_minute
    FROM smoothed s JOIN kept k ON k.feed = s.feed AND k.player = s.player AND k.nth = s.nth + 1
)
SELECT feed, player, time_fetched, adds_per_minute, if(level < 1e-6, 0, level) AS smoothed_apm
FROM smoothed
"""


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score momentum as an exponential moving average of the add rate with a one-hour half-life."""
    with sized_keys(HISTORY.read(spark, data_dir), SERIES) as is_long:
        rates_df = history_rates(spark, data_dir)
    return momentum.smoothed_rates(rates_df, is_long=is_long)
