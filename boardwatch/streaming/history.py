"""Streaming jobs for possibly out-of-order history rows. ``apply`` processes one micro-batch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.operators import rates
from boardwatch.operators.quality import with_lateness
from boardwatch.operators.rates import OBSERVATION, ROW_KEY, SERIES, SERIES_ORDER
from boardwatch.operators.sequences import get_latest_fetch_times
from boardwatch.operators.skew import lookup, null_safe_semi_join
from boardwatch.operators.spells import find_feed_gaps
from boardwatch.session import cached, run_concurrently, materialize
from boardwatch.sources import inputs, schemas
from boardwatch.sources.tables import (
    AppendTable,
    DatePartitionedTable,
    UpsertTable,
    OverwriteTable,
    TimeIndexedTable,
    first_day,
    write_all,
)


class RatesJob:
    """Append the rate of each incoming observation to ``log``, with the batch ID as ``load``.

    Each player's latest row is kept in state indefinitely, since a rate can span any gap. A late
    row also gets a rate, and the row after it is re-appended with ``action`` "update". Duplicate
    rows are ignored. With ``collated``, ``player`` is normalized and ``spelling`` is the original.
    """

    def __init__(
        self, spark: SparkSession, folder: str, collated: bool = False
    ) -> None:
        self.collated = collated
        self.log = TimeIndexedTable(spark, f"{folder}/rates", schemas.RATE_LOG)
        self.last_rows = UpsertTable(
            spark, f"{folder}/last_rows", schemas.OBSERVATIONS, SERIES
        )

    def current(self, since: date = date.min, before: int | None = None) -> DataFrame:
        """Return the latest version of each row, matching ``counter_rates`` on all input so far."""
        log_rows = self.log.read_since(since, before)
        updates = log_rows.filter(F.col("action") == "update")
        updates = updates.groupBy(*ROW_KEY).agg(F.max("load").alias("last"))
        versions = lookup(log_rows, updates, ROW_KEY, "left")
        return versions.filter(
            F.isnull("last") | (F.col("load") == F.col("last"))
        ).drop("last")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Compute rates from each player's last stored row. The log is read only for late rows."""
        rows = rates.with_player_match_key(batch_df.select(*OBSERVATION), self.collated)
        block_summary = materialize(rates.summarize_series_blocks(rows))
        with cached(self.last_rows.read_for(block_summary, before=batch)) as last_rows:
            latest_rows = rates.last_observations(
                last_rows.unionByName(block_summary.select(*OBSERVATION))
            )
            run_concurrently(
                self.log.spark,
                lambda: self._log_changes(
                    self._changes(rows, block_summary, last_rows, batch), batch
                ),
                lambda: self.last_rows.write(latest_rows, batch),
            )

    def _log_changes(self, changes: DataFrame, batch: int) -> None:
        self.log.write(changes.withColumn("load", F.lit(batch)), batch)

    def _changes(
        self,
        rows: DataFrame,
        block_summary: DataFrame,
        last_rows: DataFrame,
        batch: int,
    ) -> DataFrame:
        series_sizes = block_summary.groupBy(*SERIES).agg(F.sum("rows").alias("rows"))
        max_series_size = series_sizes.agg(F.max("rows")).first()[0] or 0

        def build_inserts(in_order_rows: DataFrame) -> DataFrame:
            log_columns = {
                "action": F.lit("insert"),
                "old_adds_per_minute": F.lit(None),
            }
            if self.collated:
                return rates.counter_rates(
                    in_order_rows, last_rows, ["spelling"], max_series_size
                ).withColumns(log_columns)
            # Here spelling equals player, so add it afterwards to avoid shuffling and sorting both.
            log_columns["spelling"] = F.col("player")
            return rates.counter_rates(
                in_order_rows, last_rows, longest_series=max_series_size
            ).withColumns(log_columns)

        if not _has_out_of_order_feed(block_summary, last_rows):
            return build_inserts(rows)
        in_order_rows, late_rows = _split_late_rows(rows, last_rows)
        if (start_date := first_day(late_rows)) is None:
            return build_inserts(rows)
        affected_rates = null_safe_semi_join(
            self.current(start_date, before=batch), late_rows, SERIES
        )
        corrections = rates.rate_changes(
            materialize(affected_rates), last_rows, late_rows, start_date, ["spelling"]
        )
        return build_inserts(in_order_rows).unionByName(corrections)


def _has_out_of_order_feed(block_summary: DataFrame, last_rows: DataFrame) -> bool:
    """Check for late data using one row per feed, so in-order batches skip the row-level joins."""
    feed_starts = block_summary.groupBy("feed").agg(F.min("first_time").alias("start"))
    feed_times = feed_starts.join(get_latest_fetch_times(last_rows, ["feed"]), "feed")
    return not feed_times.filter(F.col("start") <= F.col("time_fetched")).isEmpty()


def _split_late_rows(
    rows: DataFrame, last_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (in-order, late) relative to the last stored row of each series.

    Most rows are newer than their feed's latest. Only the rest are joined by series and materialized.
    """
    feed_key = F.struct("feed").alias("board")
    fetch_time = F.col("time_fetched")
    latest_per_feed = last_rows.groupBy(feed_key).agg(
        F.struct(F.max(fetch_time).alias("time")).alias("known")
    )
    is_new = F.isnull("known") | (fetch_time > F.col("known.time")).eqNullSafe(True)
    with_feed_latest = lookup(
        rows.select("*", feed_key), latest_per_feed, ["board"], "left"
    )
    new_rows, late_candidates = (
        with_feed_latest.filter(condition).select(*rows.columns)
        for condition in (is_new, ~is_new)
    )

    series_key = F.struct(*SERIES).alias("series")
    sort_key = F.struct(*SERIES_ORDER)
    series_ends = last_rows.select(series_key, sort_key.alias("end"))
    with_series_end = lookup(
        late_candidates.select("*", series_key), series_ends, ["series"], "left"
    )
    flagged = materialize(
        with_series_end.select(
            *rows.columns, (sort_key <= F.col("end")).alias("overtaken")
        )
    )
    in_order_rows, late_rows = (
        flagged.filter(f"overtaken IS {condition}")
        for condition in ("NOT TRUE", "TRUE")
    )
    return new_rows.union(in_order_rows.drop("overtaken")), late_rows.drop("overtaken")


class LateRowsJob:
    """Route rows to ``late`` if stored after a newer row of the same player, else to ``on_time``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.on_time = AppendTable(
            spark, f"{folder}/on_time_rows", inputs.HISTORY.schema
        )
        self.late = AppendTable(spark, f"{folder}/late_rows", schemas.LATE_ROWS)
        self.newest = UpsertTable(
            spark, f"{folder}/newest_seen", schemas.LATEST_FETCH_TIMES, SERIES
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Write each distinct row of the batch to exactly one of the two tables.

        The batch is scanned twice: once to aggregate by series, and once to split its rows.
        """
        aggregations = F.max("time_fetched").alias("time_fetched"), F.count("*").alias(
            "rows"
        )
        series_stats = materialize(batch_df.groupBy(*SERIES).agg(*aggregations))
        longest_series = series_stats.orderBy(F.desc("rows")).first()
        latest_times = materialize(self.newest.read_for(series_stats, before=batch))
        fetch_times = latest_times.unionByName(series_stats.drop("rows"))
        with cached(
            with_lateness(
                batch_df, latest_times, longest_series.rows if longest_series else 0
            )
        ) as flagged:
            # Run this write first to populate the cache. A concurrent write would recompute the rows.
            self.late.write(flagged.filter(F.col("late")), batch)
            outputs = {
                self.on_time: flagged.filter(~F.col("late")),
                self.newest: get_latest_fetch_times(fetch_times, SERIES),
            }
            write_all(batch, outputs)


class FeedOutagesJob:
    """Record in ``table`` when a feed stops reporting while others continue, and when it resumes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience: timedelta = timedelta(hours=12),
    ) -> None:
        self.patience = patience
        self.table = DatePartitionedTable(
            spark, f"{folder}/silences", f"{schemas.FEED_OUTAGES}, date date"
        )
        self.heard = OverwriteTable(spark, f"{folder}/heard", schemas.FEED_ACTIVITY)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Open outages detected as of the latest event time, and close those that have ended.

        A poll between a feed's first and latest can only split a stored outage that contains it.
        """
        activity = self.heard.read(before=batch)
        fetch_time = F.col("time_fetched")
        polls = materialize(batch_df.select("feed", fetch_time).distinct())
        updated_activity = (
            activity.unionByName(polls.withColumn("first_poll", fetch_time))
            .groupBy("feed")
            .agg(
                F.max(fetch_time).alias("time_fetched"),
                F.min("first_poll").alias("first_poll"),
            )
        )
        prev_max_time, max_time = (
            df.agg(F.max(fetch_time)).first()[0] for df in (activity, updated_activity)
        )
        if max_time is None:
            return

        is_outside_gap = (fetch_time <= F.col("start")) | (fetch_time >= F.col("end"))
        gaps = self._gaps(activity, updated_activity, batch)
        polls_in_gaps = materialize(
            lookup(polls, gaps, ["feed"]).filter(~is_outside_gap.eqNullSafe(True))
        )
        latest_polls = activity.select("feed", fetch_time)
        poll_times = latest_polls.union(
            polls_in_gaps.select("feed", F.explode(F.array("start", fetch_time, "end")))
        )
        # Only these polls can mark the start of a new or changed outage.
        unreported = latest_polls.filter(
            fetch_time + self.patience >= timestamp_literal(prev_max_time or max_time)
        )
        candidate_starts = unreported.union(
            polls_in_gaps.select("feed", F.explode(F.array("start", fetch_time)))
        )

        key_cols = ["feed", "last_poll"]
        date_col = calendar_day("last_poll").alias("date")
        outages = find_feed_gaps(poll_times.dropna(), max_time, self.patience)
        changed_outages = outages.join(
            candidate_starts.toDF(*key_cols), key_cols, "left_semi"
        ).select("*", date_col)
        split_outages = (
            polls_in_gaps.select("feed", "start")
            .toDF(*key_cols)
            .dropna()
            .select("*", date_col)
        )
        self.table.upsert(changed_outages, batch, key_cols, cleared=split_outages)
        self.heard.write(updated_activity, batch)

    def _gaps(
        self, activity: DataFrame, updated_activity: DataFrame, batch: int
    ) -> DataFrame:
        """Return the intervals where a poll matters: stored outages and outside a feed's known range.

        A null ``start`` or ``end`` means unbounded.
        """
        return (
            self.table.read(before=batch)
            .dropna(subset="resumed_at")
            .select(
                "feed",
                F.col("last_poll").alias("start"),
                F.col("resumed_at").alias("end"),
            )
            .unionByName(
                activity.select("feed", F.col("time_fetched").alias("start")), True
            )
            .unionByName(
                activity.select("feed", F.col("first_poll").alias("end")), True
            )
            .unionByName(
                updated_activity.select("feed").join(activity, "feed", "left_anti"),
                True,
            )
        )
