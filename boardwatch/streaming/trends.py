"""Streaming jobs that consume the ``history.RatesJob`` log, including late rows and corrections."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.operators import buzz, leaderboards, spells
from boardwatch.operators.leaderboards import (
    FEED_DAY_KEYS,
    PEAK_RATE_COLUMN,
    PLAYER_DAY_KEYS,
)
from boardwatch.operators.messages import buzz_messages
from boardwatch.operators.rates import ROW_KEY, SERIES, with_player_match_key
from boardwatch.operators.sequences import get_last_per_key
from boardwatch.operators.skew import null_safe_semi_join
from boardwatch.rules import BuzzRule
from boardwatch.session import cached, materialize
from boardwatch.sources import schemas
from boardwatch.sources.tables import (
    AppendTable,
    DatePartitionedTable,
    UpsertTable,
    OverwriteTable,
    TimeIndexedTable,
    first_day,
)
from boardwatch.streaming.history import RatesJob


def _is_or_was_buzzing(rule: BuzzRule) -> Column:
    """Return whether a log row meets the buzz rule, or met it before being corrected."""
    max_rate = F.greatest("adds_per_minute", "old_adds_per_minute")
    return (
        F.isnotnull("player")
        & (F.col("buzz_index") <= rule.max_rank)
        & (max_rate >= rule.min_rate)
    )


def _record_first_alerts(
    changes: DataFrame, ledger: TimeIndexedTable, rule: BuzzRule, batch: int
) -> None:
    """Append the batch's first alert per feed, player and day, unless the ledger already has one."""
    with cached(buzz.buzz_alerts(changes, rule, carry=["spelling"])) as candidates:
        sent_alerts = ledger.read_since(first_day(candidates) or date.max, before=batch)
        new_alerts = candidates.join(
            with_player_match_key(sent_alerts, rule.collated),
            list(PLAYER_DAY_KEYS),
            "left_anti",
        )
        ledger.write(buzz.restore_player_names(new_alerts), batch)


class BuzzAlertsJob:
    """Write one alert per trending player, feed and day to ``ledger`` and ``outbox``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        rule: BuzzRule = BuzzRule(),
    ) -> None:
        self.feeds, self.rule = feeds, rule
        self.ledger = TimeIndexedTable(
            spark, f"{folder}/buzz_alerts", schemas.BUZZ_ALERTS
        )
        self.outbox = AppendTable(spark, f"{folder}/buzz_outbox", schemas.OUTBOX)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Emit the alerts triggered by the batch. Corrections never retract an alert."""
        _record_first_alerts(changes, self.ledger, self.rule, batch)
        message_rows = buzz.to_message_rows(self.ledger.read_batch(batch))
        self.outbox.write(buzz_messages(message_rows, self.feeds), batch)


class DueAlertsJob:
    """Incrementally maintain ``table`` as the result of ``buzz_alerts`` over all rows so far.

    A late row can create, move or retract an alert. ``ledger`` records only the first alert
    triggered for each feed, player and day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: BuzzRule = BuzzRule()
    ) -> None:
        self.rule = rule
        self.table = DatePartitionedTable(
            spark, f"{folder}/due_alerts", schemas.BUZZ_ALERTS
        )
        self.ledger = TimeIndexedTable(
            spark, f"{folder}/due_alerts_ledger", schemas.BUZZ_ALERTS
        )
        self.grounds = TimeIndexedTable(
            spark, f"{folder}/due_alerts_rows", schemas.RATE_LOG
        )

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Recompute alerts for each player and day whose qualifying rows changed in the batch."""
        self.grounds.write(changes.filter(_is_or_was_buzzing(self.rule)), batch)
        changes = self.grounds.read_batch(batch)
        if (start_date := first_day(changes)) is None:
            return
        affected_keys = changes.select(*SERIES, calendar_day().alias("date"))
        versions = self.grounds.read_since(start_date, before=batch + 1).withColumn(
            "date", calendar_day()
        )
        latest_rows = get_last_per_key(
            null_safe_semi_join(versions, affected_keys, PLAYER_DAY_KEYS),
            ROW_KEY,
            ["load"],
        )
        self.table.upsert(
            buzz.buzz_alerts(latest_rows, self.rule),
            batch,
            PLAYER_DAY_KEYS,
            cleared=affected_keys,
        )
        _record_first_alerts(changes, self.ledger, self.rule, batch)


class EpisodesJob:
    """Sessionize buzz episodes into ``table``, opening each on its first row and then extending it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: BuzzRule = BuzzRule(),
        gap: timedelta = spells.MAX_EPISODE_GAP,
    ) -> None:
        self.rule, self.gap = rule, gap
        self.table = DatePartitionedTable(
            spark, f"{folder}/episodes", f"{schemas.EPISODES}, date date"
        )
        self.latest = UpsertTable(
            spark, f"{folder}/latest_episodes", schemas.EPISODES, SERIES
        )
        self.grounds = AppendTable(spark, f"{folder}/episode_rows", schemas.RATE_LOG)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Extend each player's latest episode, or recompute them all on a late or corrected row."""
        self.grounds.write(changes.filter(_is_or_was_buzzing(self.rule)), batch)
        rows = self.grounds.read_batch(batch)
        join_keys = list(SERIES)
        latest_episodes = materialize(self.latest.read_for(rows, before=batch))
        needs_recompute = (F.col("action") == "update") | (
            F.col("time_fetched") < F.col("last_time")
        )
        stale_series = materialize(
            rows.join(latest_episodes, join_keys, "left")
            .filter(needs_recompute)
            .select(join_keys)
        )
        stale_episodes = None
        if not stale_series.isEmpty():
            versions = null_safe_semi_join(
                self.grounds.read(before=batch + 1), stale_series, SERIES
            )
            rows = rows.join(stale_series, join_keys, "anti")
            rows = rows.unionByName(get_last_per_key(versions, ROW_KEY, ["load"]))
            latest_episodes = latest_episodes.join(stale_series, join_keys, "anti")
            stale_episodes = null_safe_semi_join(
                self.table.read(before=batch), stale_series, SERIES
            )
        with cached(
            spells.sessionize_buzz_episodes(rows, latest_episodes, self.rule, self.gap)
        ) as episodes:
            dated_episodes = episodes.withColumn("date", calendar_day("first_time"))
            self.table.upsert(
                dated_episodes, batch, [*SERIES, "first_time"], cleared=stale_episodes
            )
            self.latest.write(
                get_last_per_key(episodes, SERIES, ["first_time"]),
                batch,
                cleared=stale_series,
            )


class DailyRateLeadersJob:
    """Write each day's leaders by peak rate to ``table`` once any feed is ``delay`` past day end.

    Each day is written once. A feed's leaderboard for a closed day is recomputed only for late rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        places: int = leaderboards.DEFAULT_TOP_N,
        delay: timedelta = timedelta(hours=1),
    ) -> None:
        self.places = places
        self.delay = delay
        self.rates = RatesJob(spark, folder)
        self.table = DatePartitionedTable(
            spark, f"{folder}/daily_rate_leaders", schemas.DAILY_RATE_LEADERS
        )
        self.first_open_day = OverwriteTable(
            spark, f"{folder}/first_open_day", "date date"
        )

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Compute leaderboards for the days the batch closes and any closed days it changes."""
        date_col = calendar_day().alias("date")
        min_date, max_time, max_load = changes.agg(
            F.min(date_col), F.max("time_fetched"), F.max("load")
        ).first()
        if min_date is None:
            return
        [prev_watermark] = self.first_open_day.read(before=batch).first() or [date.min]
        watermark = max(prev_watermark, (max_time - self.delay).date())
        if min(min_date, prev_watermark) < watermark:
            rates = self.rates.current(
                min(min_date, prev_watermark), before=max_load + 1
            ).select("*", date_col)
            was_closed, is_closed = (
                F.col("time_fetched") < timestamp_literal(d)
                for d in (prev_watermark, watermark)
            )
            reopened_keys = (
                changes.filter(was_closed).select("feed", date_col).distinct()
            )
            rows_to_rank = rates.filter(is_closed & ~was_closed)
            if min_date < prev_watermark:
                rows_to_rank = rows_to_rank.unionByName(
                    null_safe_semi_join(rates, reopened_keys, FEED_DAY_KEYS)
                )
            peak_rates = leaderboards.daily_max_rate(rows_to_rank).dropna(
                subset=PEAK_RATE_COLUMN
            )
            leaders = leaderboards.top_with_ties(
                peak_rates, PEAK_RATE_COLUMN, self.places
            )
            self.table.upsert(leaders, batch, FEED_DAY_KEYS, cleared=reopened_keys)
            self.first_open_day.write(
                changes.limit(1).select(F.lit(watermark).alias("date")), batch
            )
