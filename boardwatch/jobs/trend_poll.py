"""Trend job: store changed board snapshots and alert on each day's new fast-rising players."""

import math
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.names import fold_spelling
from boardwatch.functions.times import timestamp_literal
from boardwatch.jobs.page_job import PageJob
from boardwatch.operators import buzz, intake, trend_pages
from boardwatch.operators.fingerprints import fingerprint, snapshot_fingerprints
from boardwatch.operators.messages import buzz_messages
from boardwatch.operators.page_audit import TREND
from boardwatch.operators.rates import OBSERVATION, SNAPSHOT
from boardwatch.operators.sequences import get_latest_poll
from boardwatch.operators.skew import estimate_max_key_sizes
from boardwatch.operators.snapshots import (
    compare_snapshots,
    share_of_total,
    with_storage_columns,
)
from boardwatch.rules import BuzzRule
from boardwatch.session import cached, run_concurrently, materialize
from boardwatch.sources import schemas
from boardwatch.sources.tables import (
    SEED_BATCH,
    AppendTable,
    UpsertTable,
    TimeIndexedTable,
    first_day,
)


class HistoryJob(PageJob):
    """Append snapshots to ``history`` when their adds differ from the feed's latest stored one.

    ``earlier_history`` holds data that predates this job. It is read once, on the first run, and
    never copied or modified.
    """

    kind = TREND
    page_log_schema = f"{schemas.PAGE_LOG}, content array<string>"
    last_polls_schema = f"{schemas.LAST_POLLS}, content array<string>"

    def __init__(
        self, spark: SparkSession, folder: str, earlier_history: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.earlier_history = earlier_history
        self.history = AppendTable(
            spark, f"{folder}/history", schemas.HISTORY, "fetch_date"
        )

    def _take_over(self) -> None:
        if self.earlier_history is not None:
            self._take_over_last_polls(self.earlier_history)

    def _take_over_last_polls(
        self, history: DataFrame, fingerprinted: bool = False
    ) -> None:
        """Seed ``last_polls`` from ``history``, unless it is already initialized.

        If ``fingerprinted``, ``history`` has one row per poll, with ``content`` set on the latest.
        """
        if self.last_polls.batches():
            return
        if fingerprinted:
            latest_polls = get_latest_poll(history)
        else:
            latest_rows = materialize(get_latest_poll(history.select(*OBSERVATION)))
            latest_polls = snapshot_fingerprints(
                latest_rows, {"content": F.col("adds")}
            )
        self.last_polls.write(
            latest_polls.withColumnRenamed("time_fetched", "poll_time"), SEED_BATCH
        )

    def _screen(self, checked_pages: DataFrame, last_polls: DataFrame) -> DataFrame:
        with_adds = checked_pages.withColumn("adds", trend_pages.counts("adds"))
        with_content = with_adds.withColumn("content", fingerprint(F.col("adds")))
        return intake.mark_unchanged(super()._screen(with_content, last_polls))

    def _process(self, polls: DataFrame, batch_id: int) -> None:
        rows = trend_pages.parse_snapshot_rows(
            polls.filter(F.col("outcome") == intake.ACCEPTED)
        )
        self.history.write(with_storage_columns(rows), batch_id)


class TrendPollJob(HistoryJob):
    """After every poll, changed or not, alert on the day's rising players not yet in ``ledger``.

    Each run reads the new pages and the polled feeds' rows from a small ``context`` table instead
    of scanning the history. ``earlier_ledger`` holds sent alerts that predate this job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        rule: BuzzRule = BuzzRule(),
        earlier_history: DataFrame | None = None,
        earlier_ledger: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, earlier_history)
        self.feeds = feeds
        self.rule = rule
        self.earlier_ledger = earlier_ledger
        self.context = UpsertTable(
            spark, f"{folder}/context", schemas.OBSERVATIONS, ["feed"]
        )
        self.ledger = TimeIndexedTable(spark, f"{folder}/ledger", schemas.BUZZ_LEDGER)
        self.outbox = AppendTable(spark, f"{folder}/outbox", schemas.OUTBOX)

    def replay_stored(self, snapshots: DataFrame) -> None:
        """Replay stored snapshots as the job's first polls, storing changes and emitting alerts.

        This is a no-op if the job has already processed a poll.
        """
        self._claim_folder()
        if self.last_polls.batches():
            return
        player_key = fold_spelling(F.col("player")) if self.rule.collated else "player"
        max_snapshot_size, max_series_length = estimate_max_key_sizes(
            snapshots, SNAPSHOT, [player_key, "feed"]
        )
        polls = compare_snapshots(
            snapshots, newest_content=True, largest_snapshot=max_snapshot_size
        )
        polls = materialize(polls.drop("prev_time_fetched"))
        rows = share_of_total(
            snapshots,
            carry=["team_position", "drops", "total"],
            without=polls.filter("unchanged"),
            by_day=True,
            largest_snapshot=max_snapshot_size,
        )
        history = AppendTable(
            self.spark,
            self.history.path,
            schemas.HISTORY,
            "fetch_date",
            rebalance=False,
        )
        write_history = partial(history.write, with_storage_columns(rows), SEED_BATCH)
        changed_polls = polls.filter(~F.col("unchanged"))
        self._store_and_check(
            write_history,
            polls.select(*SNAPSHOT),
            SEED_BATCH,
            changed_polls,
            max_series_length,
        )
        self._take_over_last_polls(polls, fingerprinted=True)

    def _take_over(self) -> None:
        """Seed ``context`` and ``last_polls`` from ``earlier_history`` on the first run.

        The context includes each feed's latest poll, which avoids a second scan of the history.
        """
        if self.earlier_history is not None and not self.last_polls.batches():
            self.context.write(buzz.get_alert_context(self.earlier_history), SEED_BATCH)
            self._take_over_last_polls(self.context.read())

    def _process(self, polls: DataFrame, batch_id: int) -> None:
        log = self.page_log.read_batch(batch_id).filter(intake.is_poll())
        poll_times = log.select("feed", F.col("poll_time").alias("time_fetched"))
        self._store_and_check(
            partial(super()._process, polls, batch_id), poll_times, batch_id
        )

    def _store_and_check(
        self,
        write_history: Callable[[], None],
        polls: DataFrame,
        batch_id: int,
        stored_polls: DataFrame | None = None,
        max_series_length: float = math.inf,
    ) -> None:
        """Write the batch's history, then emit alerts and update the context.

        The polled feeds' context is read concurrently with ``write_history``. ``stored_polls`` and
        ``max_series_length`` describe the union of that context and the batch's history. Each
        saves a scan when provided.
        """
        _, start_date, context = run_concurrently(
            self.spark,
            write_history,
            lambda: first_day(polls),
            lambda: self.context.read_for(polls, before=batch_id),
        )
        if start_date is None:
            return
        observations = context.unionByName(
            self.history.read_batch(batch_id).select(*OBSERVATION)
        )
        with cached(context):
            run_concurrently(
                self.spark,
                lambda: self._alert(
                    polls, observations, start_date, batch_id, max_series_length
                ),
                lambda: self.context.write(
                    buzz.get_alert_context(observations, stored_polls), batch_id
                ),
            )

    def _alert(
        self,
        polls: DataFrame,
        observations: DataFrame,
        start_date: date,
        batch_id: int,
        max_series_length: float,
    ) -> None:
        sent_alerts = self._sent_since(start_date, batch_id)
        alerts = buzz.compute_alerts_for_polls(
            polls, observations, sent_alerts, self.rule, max_series_length
        )
        self.ledger.write(alerts, batch_id)
        self.outbox.write(
            buzz_messages(self.ledger.read_batch(batch_id), self.feeds), batch_id
        )

    def _sent_since(self, start_date: date, batch_id: int) -> DataFrame:
        sent_alerts = self.ledger.read_since(start_date, before=batch_id).select(
            "feed", "player", "time_fetched"
        )
        if self.earlier_ledger is None:
            return sent_alerts
        earlier_alerts = self.earlier_ledger.filter(
            F.col("time_fetched") >= timestamp_literal(start_date)
        )
        return sent_alerts.unionByName(earlier_alerts.select(*sent_alerts.columns))
