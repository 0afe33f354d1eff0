"""Ordered time-series operations that stay parallel under data skew.

A window partitioned by feed processes the largest feed in a single task. These operations partition
by daily time slice instead, then combine the slices using at most two boundary rows from each.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, epoch_micros, period_number
from boardwatch.operators.skew import lookup, get_salt_count
from boardwatch.session import materialize

# Takes an accessor for the previous interval's columns and returns whether this interval extends its run.
ContinuationPredicate = Callable[[Callable[[str], Column]], Column]


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    slice_of: Callable[[str], Column] = calendar_day,
) -> DataFrame:
    """Add values from the previous and next rows of each series, like ``lag`` and ``lead``.

    ``previous`` and ``following`` map output columns to source columns. ``order`` must start with a
    timestamp and be unique within a series. Use ``slice_of`` to partition a very dense series into
    slices shorter than a day.
    """
    shifts = [(name, source, 1, "_opens") for name, source in (previous or {}).items()]
    shifts += [
        (name, source, -1, "_closes") for name, source in (following or {}).items()
    ]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    within_slice_exprs = {
        name: F.lag(source, offset).over(slice_window)
        for name, source, offset, _ in shifts
    }
    cross_slice_exprs = {
        name: F.when(
            F.col(boundary_flag), F.lag(source, offset).over(boundary_window)
        ).otherwise(F.col(name))
        for name, source, offset, boundary_flag in shifts
    }
    sliced = rows.withColumn("_slice", slice_of(order[0])).withColumns(
        within_slice_exprs
    )
    return (
        _with_boundary_partition(sliced, keys, order)
        .withColumns(cross_slice_exprs)
        .drop("_slice", "_opens", "_closes", "_lane")
    )


def _with_boundary_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the partition key ``_lane``: null for each slice's first and last rows, otherwise the slice."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_flags = {
        "_opens": F.lag(order[0]).over(slice_window).isNull(),
        "_closes": F.lead(order[0]).over(slice_window).isNull(),
    }
    is_interior = ~F.col("_opens") & ~F.col("_closes")
    return rows.withColumns(boundary_flags).withColumn(
        "_lane", F.when(is_interior, F.col("_slice"))
    )


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add a running aggregate (sum, min or max) of ``value`` over a series' strictly earlier rows.

    Rows with a null ``time_col`` sort before all others and are not returned, so callers can use
    them to seed the aggregate with totals from a previous load.
    """
    sliced = rows.withColumns({"_day": calendar_day(time_col), "_value": value})
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_day_aggregates = (
        sliced.groupBy(*keys, "_day")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(prior_days_window))
    )
    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(epoch_micros(time_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.unionByName(prior_day_aggregates, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(intraday_window))
        .filter(F.col(time_col).isNotNull())
        .drop("_day", "_value")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    continues: ContinuationPredicate,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Merge the consecutive intervals of each series into maximal runs (gaps and islands).

    Intervals and runs span ``first_time`` to ``last_time``. Each entry in ``measures`` aggregates
    the column of the same name and must give the same result when reapplied to partial aggregates.
    """

    def merge_within_partition(
        rows: DataFrame, partition_col: str, extends_run: ContinuationPredicate
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("first_time")
        run_start_flag = F.when(
            extends_run(lambda column: F.lag(column).over(window)), 0
        ).otherwise(1)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            rows.withColumn("_starts", run_start_flag)
            .withColumn("_run", F.sum("_starts").over(cumulative_window))
            .groupBy(*keys, partition_col, "_run")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *(measure.alias(name) for name, measure in measures.items()),
            )
        )

    def continues_across_days(prev: Callable[[str], Column]) -> Column:
        return (prev("_slice") != F.col("_slice")) & continues(prev)

    daily_runs = merge_within_partition(
        intervals.withColumn("_slice", calendar_day("first_time")), "_slice", continues
    )
    runs = merge_within_partition(
        _with_boundary_partition(daily_runs, keys, ["first_time"]),
        "_lane",
        continues_across_days,
    )
    return runs.drop("_lane", "_run")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, within ``tolerance``.

    ``right`` must be unique by keys and time, and share no other columns with ``left``. Both sides
    are unioned and sorted in time buckets as long as the tolerance, which avoids a range join.
    Buckets with very many left rows are salted, and their right rows are replicated to every salt.
    """
    value_columns = [name for name in right.columns if name not in keys]
    bucket_keys = [*keys, "_period"]
    left_rows = materialize(
        left.withColumn("_period", period_number(left_time, tolerance))
    )
    salt_count = get_salt_count(left_rows, bucket_keys)
    period = period_number(right_time, tolerance)
    right_rows = (
        right.join(
            materialize(left_rows.select(*keys).distinct()), list(keys), "left_semi"
        )
        .select(
            *keys,
            F.explode(F.array(period, period + 1)).alias("_period"),
            F.col(right_time).alias("_time"),
            F.struct(*value_columns).alias("_offer"),
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    )
    left_rows = left_rows.withColumns(
        {"_time": F.col(left_time), "_salt": F.pmod(F.hash(*left.columns), salt_count)}
    )
    is_left_row = F.col("_offer").isNull()
    cumulative_window = (
        Window.partitionBy(*bucket_keys, "_salt")
        .orderBy("_time", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match = F.col("_match")
    within_tolerance = match[right_time] >= F.col(left_time) - tolerance
    return (
        left_rows.unionByName(right_rows, allowMissingColumns=True)
        .withColumn(
            "_match", F.last("_offer", ignorenulls=True).over(cumulative_window)
        )
        .filter(is_left_row)
        .select(
            *left.columns,
            *(
                F.when(within_tolerance, match[name]).alias(name)
                for name in value_columns
            ),
        )
    )


def build_poll_sequence(rows: DataFrame) -> DataFrame:
    """Return each distinct (feed, time_fetched) with the feed's ``prev_poll`` and ``next_poll``."""
    return with_lag_lead(
        rows.select("feed", "time_fetched").distinct(),
        keys=["feed"],
        order=["time_fetched"],
        previous={"prev_poll": "time_fetched"},
        following={"next_poll": "time_fetched"},
    )


def get_latest_fetch_times(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``time_fetched`` for each key."""
    return rows.groupBy(*keys).agg(F.max("time_fetched").alias("time_fetched"))


def get_latest_poll(rows: DataFrame) -> DataFrame:
    """Return all rows at each feed's latest ``time_fetched``."""
    return lookup(
        rows,
        get_latest_fetch_times(rows, ["feed"]),
        ["feed", "time_fetched"],
        "left_semi",
    )


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, using partial aggregation before the shuffle."""
    value_columns = [column for column in rows.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    # This is a sort-based aggregate, so a leading hash key avoids most string comparisons.
    grouped = rows.groupBy(F.xxhash64(*keys), *keys)
    return grouped.agg(last_row).select(*keys, "_last.*").select(*rows.columns)
