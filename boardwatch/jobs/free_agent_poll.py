"""Poll job that alerts each league to its highly rostered free agents, subject to a cooldown."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.jobs.page_job import PageJob
from boardwatch.operators import free_agents, intake, listing_pages
from boardwatch.operators.free_agents import POLL_KEYS
from boardwatch.operators.messages import free_agent_messages
from boardwatch.operators.page_audit import LISTING
from boardwatch.rules import FreeAgentRule
from boardwatch.session import run_concurrently
from boardwatch.sources import inputs, schemas
from boardwatch.sources.ledger_csv import CsvLedgerStore
from boardwatch.sources.tables import AppendTable


class ListingsJob(PageJob):
    """Append all rows from listing pages accepted as polls to the ``listings`` table."""

    kind = LISTING

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.listings = AppendTable(spark, f"{folder}/listings", inputs.LISTINGS.schema)

    def _process(self, polls: DataFrame, batch: int) -> None:
        self.listings.write(listing_pages.extract_listing_rows(polls), batch)


class FreeAgentPollJob(ListingsJob):
    """Write each alert to ``alerts`` and ``outbox``, and replace the league's file in ``ledgers``.

    The ledger files hold the job's state. Each run reloads them for the polled leagues, so edits
    and resets take effect immediately. They are seeded from ``earlier_ledger``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        rule: FreeAgentRule = FreeAgentRule(),
        earlier_ledger: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.feeds = feeds
        self.rule = rule
        self.earlier_ledger = earlier_ledger
        self.alerts = AppendTable(spark, f"{folder}/alerts", schemas.PAGE_ALERTS)
        self.outbox = AppendTable(spark, f"{folder}/outbox", schemas.OUTBOX)
        self.ledgers = CsvLedgerStore(spark, f"{folder}/ledgers")
        self.manifest = self.ledgers.manifest
        self.row_quarantine = AppendTable(
            spark, f"{folder}/row_quarantine", schemas.ROW_QUARANTINE
        )

    def _take_over(self) -> None:
        if self.earlier_ledger is not None and not self.page_log.batches():
            self.ledgers.write(self.earlier_ledger, origin="earlier")

    def _process(self, polls: DataFrame, batch: int) -> None:
        # Read from the page log because pages with no rows still count as polls.
        poll_keys = (
            self.page_log.read_batch(batch)
            .filter(intake.is_poll())
            .select("page_id", *POLL_KEYS)
        )
        write_listings = partial(super()._process, polls, batch)
        _, ledger = run_concurrently(
            self.spark, write_listings, lambda: self.ledgers.read(poll_keys)
        )
        listing_rows = self.listings.read_batch(batch)
        candidates = poll_keys.join(
            free_agents.collect_candidates_per_poll(listing_rows, self.rule),
            list(POLL_KEYS),
            "left",
        ).withColumn("candidates", F.coalesce("candidates", F.array()))
        self.alerts.write(
            free_agents.cooldown_alerts(candidates, ledger, self.rule), batch
        )

        alerts = self.alerts.read_batch(batch)
        run_concurrently(
            self.spark,
            lambda: self.ledgers.write(
                free_agents.build_last_alert_ledger(alerts), f"batch-{batch}"
            ),
            lambda: self.outbox.write(free_agent_messages(alerts, self.feeds), batch),
            lambda: self.row_quarantine.write(
                free_agents.malformed_rows(listing_rows), batch
            ),
        )
