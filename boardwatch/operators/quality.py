"""Data quality checks for invalid rows, late-arriving rows and missed polls."""

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, day_start, epoch_micros
from boardwatch.operators.rates import SERIES, SNAPSHOT
from boardwatch.operators.sequences import build_poll_sequence, with_preceding_aggregate
from boardwatch.operators.skew import apply_by_key_size

_MINUTES_PER_DAY = 24 * 60


def history_quality(
    history: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count duplicate, incomplete, inconsistent and late rows per feed and day."""
    adds = F.col("adds")
    drops = F.col("drops")
    total = F.col("total")
    row_checks = {
        "null_players": F.col("player").isNull(),
        "null_counts": adds.isNull() | drops.isNull() | total.isNull(),
        "bad_totals": total < adds.cast("decimal(19,0)") + drops,
        "late_rows": F.col("time_stored") > F.col("time_fetched") + late_after,
    }
    distinct_count = F.sum("distinct_rows")
    snapshot_checks = {
        "gapped_snapshots": (F.min("first_place") != 1)
        | (F.max("last_place") != distinct_count),
        "namesake_snapshots": F.bool_or(
            F.col("player").isNotNull() & F.col("named_twice")
        ),
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("distinct_rows", "repeated_rows", *row_checks)
    ]

    def aggregate_snapshots(partial_counts: DataFrame) -> DataFrame:
        check_cols = (check.alias(name) for name, check in snapshot_checks.items())
        return partial_counts.groupBy(*SNAPSHOT).agg(*sums, *check_cols)

    def check_by_sorting(df: DataFrame) -> DataFrame:
        """Detect duplicate rows and player names in one sort, avoiding a hash table of all rows."""
        compare_cols = ("player", "buzz_index", *row_checks)
        snapshot_window = Window.partitionBy(*SNAPSHOT).orderBy(*compare_cols)
        is_duplicate = F.col("before").eqNullSafe(F.struct(*compare_cols))
        partial_counts = df.withColumn(
            "before", F.lag(F.struct(*compare_cols)).over(snapshot_window)
        ).select(
            *SNAPSHOT,
            "player",
            (~is_duplicate).cast("long").alias("distinct_rows"),
            is_duplicate.cast("long").alias("repeated_rows"),
            F.col("buzz_index").alias("first_place"),
            F.col("buzz_index").alias("last_place"),
            (~is_duplicate & F.col("before.player").eqNullSafe(F.col("player"))).alias(
                "named_twice"
            ),
            *(
                F.when(~is_duplicate & F.col(name), 1).otherwise(0).alias(name)
                for name in row_checks
            ),
        )
        return aggregate_snapshots(partial_counts)

    def check_by_grouping(df: DataFrame) -> DataFrame:
        return aggregate_snapshots(
            df.groupBy(df.columns)
            .count()
            .groupBy(*SNAPSHOT, "player")
            .agg(
                F.count("*").alias("distinct_rows"),
                F.sum(F.col("count") - 1).alias("repeated_rows"),
                F.min("buzz_index").alias("first_place"),
                F.max("buzz_index").alias("last_place"),
                (F.count("*") > 1).alias("named_twice"),
                *(F.count_if(name).alias(name) for name in row_checks),
            )
        )

    snapshots = apply_by_key_size(
        history.withColumns(row_checks).select(
            *SNAPSHOT, "buzz_index", "player", *row_checks
        ),
        SNAPSHOT,
        ordinary=check_by_sorting,
        hot=check_by_grouping,
    )
    return snapshots.groupBy("feed", calendar_day().alias("date")).agg(
        *sums,
        F.count("*").alias("snapshots"),
        *(F.count_if(name).alias(name) for name in snapshot_checks),
    )


def missed_polls(
    feeds: DataFrame,
    *captures: DataFrame,
    grace_period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each feed's scheduled times not followed by a poll in ``captures`` within ``grace_period``.

    Scheduled times are only generated for the gaps between consecutive polls.
    """
    poll_times = reduce(
        DataFrame.union, (df.select("feed", "time_fetched") for df in captures)
    )
    prev_poll = F.col("time_fetched")
    next_poll = F.col("next_poll")

    def get_missed_time(minute: Column) -> Column:
        due_time = day_start("day") + F.make_dt_interval(mins=minute)
        return F.when(
            (due_time > prev_poll) & (due_time + grace_period <= next_poll), due_time
        )

    valid_minutes = F.filter(
        "poll_minutes", lambda minute: minute.between(0, _MINUTES_PER_DAY - 1)
    )
    schedules = feeds.select("feed", F.array_distinct(valid_minutes).alias("minutes"))
    return (
        build_poll_sequence(poll_times)
        .filter(next_poll > prev_poll + grace_period)
        .join(schedules, "feed")
        .withColumn(
            "day",
            F.explode(F.sequence(calendar_day(prev_poll), calendar_day(next_poll))),
        )
        .withColumn(
            "due_time",
            F.explode(F.array_compact(F.transform("minutes", get_missed_time))),
        )
        .select("feed", "due_time", prev_poll.alias("prev_poll"), next_poll)
    )


def with_lateness(
    arrivals: DataFrame, high_watermarks: DataFrame, max_series_rows: float = math.inf
) -> DataFrame:
    """Deduplicate arrivals and flag as ``late`` those stored after a newer row of the same series.

    ``high_watermarks`` holds each series' maximum ``time_fetched`` from before these arrivals.
    ``newest_seen`` is the maximum among rows stored strictly before the current row.

    A regular series needs one shuffle, which also co-locates its duplicates. A series too large
    for one task is deduplicated and then partitioned by day. Passing ``max_series_rows``, if known,
    can avoid the scan for such series.
    """
    time_fetched = F.col("time_fetched")
    preceding_window = (
        Window.partitionBy(*SERIES)
        .orderBy(epoch_micros("time_stored"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def with_watermark_by_series(df: DataFrame) -> DataFrame:
        return (
            df.repartition(*SERIES)
            .distinct()
            .withColumn("newest_seen", F.max(time_fetched).over(preceding_window))
            .dropna(subset="time_stored")
        )

    def with_watermark_by_day(df: DataFrame) -> DataFrame:
        df = df.distinct()
        return with_preceding_aggregate(
            df, SERIES, "time_stored", "newest_seen", F.max, time_fetched
        )

    combined = arrivals.unionByName(high_watermarks, allowMissingColumns=True)
    watermarked = apply_by_key_size(
        combined,
        SERIES,
        ordinary=with_watermark_by_series,
        hot=with_watermark_by_day,
        largest=max_series_rows,
    )
    return watermarked.withColumn(
        "late", (F.col("newest_seen") > time_fetched).eqNullSafe(True)
    )
