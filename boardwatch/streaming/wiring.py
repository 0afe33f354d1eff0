"""Registry of named streams, mapping each one to its source and job."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from boardwatch.jobs import incremental
from boardwatch.jobs.trend_poll import HistoryJob
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.sources import inputs
from boardwatch.streaming import leagues, trends
from boardwatch.streaming.history import LateRowsJob, RatesJob, FeedOutagesJob
from boardwatch.streaming.runner import (
    BatchHandler,
    Stream,
    read_table_stream,
    read_stream,
    stream_folder,
)


class Job(Protocol):
    """Interface for jobs that process micro-batches by batch ID."""

    def apply(self, batch_df: DataFrame, batch: int, /) -> None:
        """Process one micro-batch. Must be idempotent."""


@dataclass(frozen=True)
class StreamConfig:
    """Input and output locations for streams. Only the inputs of the streams in use are required.

    ``history``, ``listings`` and ``pages`` are Parquet landing directories, and ``feeds`` is a
    table. Each stream stores its tables and checkpoint in ``folder``, shared with other streams.
    """

    spark: SparkSession
    folder: str
    history: str | None = None
    listings: str | None = None
    feeds: str | None = None
    pages: str | None = None
    buzz_rule: BuzzRule = BuzzRule()
    free_agent_rule: FreeAgentRule = FreeAgentRule()
    max_files: int | None = None

    def stream(self, name: str) -> Stream:
        """Build the named stream from ``STREAMS`` without starting it."""
        build_stream, build_job = STREAMS[name]
        return build_stream(
            self, build_job(self).apply, f"{self.folder}/checkpoints/{name}"
        )

    def job(self, name: str) -> Job:
        """Build the named stream's job, which gives access to its tables."""
        _, build_job = STREAMS[name]
        return build_job(self)


def _get_input_path(wiring: StreamConfig, input_name: str) -> str:
    path = getattr(wiring, input_name)
    if path is None:
        raise ValueError(f"this stream needs a location for {input_name}")
    return path


def _read_feeds(wiring: StreamConfig) -> DataFrame:
    return inputs.FEEDS.read_path(wiring.spark, _get_input_path(wiring, "feeds"))


def _make_folder_source(
    input_name: str, schema: str
) -> Callable[[StreamConfig, BatchHandler, str], Stream]:
    def build_stream(
        wiring: StreamConfig, apply: BatchHandler, checkpoint: str
    ) -> Stream:
        folder = _get_input_path(wiring, input_name)
        return stream_folder(
            wiring.spark, folder, schema, apply, checkpoint, wiring.max_files
        )

    return build_stream


_pages_source = _make_folder_source("pages", inputs.PAGE_SCHEMA)
_history = _make_folder_source("history", inputs.HISTORY.schema)
_listings_source = _make_folder_source("listings", inputs.LISTINGS.schema)


def _rate_log_source(
    wiring: StreamConfig, apply: BatchHandler, checkpoint: str
) -> Stream:
    return Stream(read_table_stream(_build_rates_job(wiring).log), apply, checkpoint)


def _listings_and_alerts_source(
    wiring: StreamConfig, apply: BatchHandler, checkpoint: str
) -> Stream:
    folder = _get_input_path(wiring, "listings")
    alerts = read_table_stream(_build_buzz_alerts_job(wiring).ledger)
    listings = read_stream(
        wiring.spark, folder, inputs.LISTINGS.schema, wiring.max_files
    )
    return Stream(
        leagues.union_listings_and_alerts(listings, alerts), apply, checkpoint
    )


def _build_rates_job(wiring: StreamConfig) -> RatesJob:
    return RatesJob(wiring.spark, wiring.folder, wiring.buzz_rule.collated)


def _build_due_alerts_job(wiring: StreamConfig) -> Job:
    return trends.DueAlertsJob(wiring.spark, wiring.folder, wiring.buzz_rule)


def _build_still_available_job(wiring: StreamConfig) -> Job:
    return leagues.StillAvailableJob(wiring.spark, wiring.folder, _read_feeds(wiring))


def _build_buzz_alerts_job(wiring: StreamConfig) -> trends.BuzzAlertsJob:
    return trends.BuzzAlertsJob(
        wiring.spark, wiring.folder, _read_feeds(wiring), wiring.buzz_rule
    )


def _build_episodes_job(wiring: StreamConfig) -> Job:
    return trends.EpisodesJob(wiring.spark, wiring.folder, wiring.buzz_rule)


def _build_cooldown_alerts_job(wiring: StreamConfig) -> Job:
    rule = wiring.free_agent_rule
    return leagues.CooldownAlertsJob(
        wiring.spark, wiring.folder, _read_feeds(wiring), rule
    )


def _make_job_factory(
    job_cls: Callable[[SparkSession, str], Job],
) -> Callable[[StreamConfig], Job]:
    return lambda wiring: job_cls(wiring.spark, wiring.folder)


# Stream name -> (source, job factory). Rate log consumers depend on "rates", and "still-available"
# also on "buzz-alerts". "changed-snapshots" writes <folder>/history, usable as the history input.
STREAMS = {
    "changed-snapshots": (_pages_source, _make_job_factory(HistoryJob)),
    "rates": (_history, _build_rates_job),
    "late-rows": (_history, _make_job_factory(LateRowsJob)),
    "silences": (_history, _make_job_factory(FeedOutagesJob)),
    "daily-leaders": (_history, _make_job_factory(incremental.DailyLeaders)),
    "daily-summaries": (_history, _make_job_factory(incremental.DailySummaries)),
    "last-observations": (_history, _make_job_factory(incremental.LastObservations)),
    "repaired-rates": (_history, _make_job_factory(incremental.RepairedRates)),
    "buzz-alerts": (_rate_log_source, _build_buzz_alerts_job),
    "due-alerts": (_rate_log_source, _build_due_alerts_job),
    "episodes": (_rate_log_source, _build_episodes_job),
    "daily-rate-leaders": (
        _rate_log_source,
        _make_job_factory(trends.DailyRateLeadersJob),
    ),
    "cooldown-alerts": (_listings_source, _build_cooldown_alerts_job),
    "still-available": (_listings_and_alerts_source, _build_still_available_job),
}
