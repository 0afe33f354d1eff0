"""Base class for the poll jobs: exactly-once page ingestion across interruptions and reruns."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators import intake
from boardwatch.operators.page_audit import PageKind, get_rejected_pages
from boardwatch.operators.skew import lookup
from boardwatch.session import cached, run_concurrently, materialize
from boardwatch.sources import files, schemas
from boardwatch.sources.html_tables import with_tables
from boardwatch.sources.tables import (
    AppendTable,
    OverwriteTable,
    TimeIndexedTable,
    first_day,
)


class PageJob(ABC):
    """Base job that processes captured pages and stores its tables in one folder.

    ``page_log`` records every page's outcome, and ``quarantine`` holds pages that are not valid
    polls. Each batch writes ``page_log`` first and ``last_polls`` last, so a batch present only in
    ``page_log`` was interrupted.
    """

    kind: PageKind
    page_log_schema = schemas.PAGE_LOG
    last_polls_schema = schemas.LAST_POLLS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.page_log = TimeIndexedTable(
            spark, f"{folder}/page_log", self.page_log_schema
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/page_quarantine", schemas.PAGE_QUARANTINE
        )
        self.last_polls = OverwriteTable(
            spark, f"{folder}/last_polls", self.last_polls_schema
        )

    def run(self, pages: DataFrame) -> None:
        """Resume any interrupted batch, then ingest the unprocessed ``pages``."""
        self._claim_folder()
        batch_id = self.last_polls.next_batch()
        if self.page_log.has(batch_id):
            interrupted_pages = self.page_log.read_batch(batch_id)
            if not interrupted_pages.join(pages, "page_id", "left_anti").isEmpty():
                raise ValueError(
                    f"batch {batch_id} was interrupted and needs its pages to finish"
                )
            self._run_batch(
                pages.join(interrupted_pages, "page_id", "left_semi"), batch_id
            )
            batch_id += 1
        if (new_pages := self._unseen(pages)) is not None:
            self._run_batch(new_pages, batch_id)

    def apply(self, pages: DataFrame, _batch_id: int) -> None:
        """Process one streaming micro-batch.

        The job assigns its own batch IDs, so batch and streaming runs can alternate.
        """
        self.run(pages)

    def _claim_folder(self) -> None:
        """Refuse the folder of another kind of job, whose batches would pass for this one's."""
        marker_path = f"{self.folder}/_job={type(self).__name__}"
        if not files.glob_paths(self.spark, marker_path):
            if files.glob_paths(self.spark, f"{self.folder}/_job=*"):
                raise ValueError(
                    f"{self.folder} holds the tables of another kind of job"
                )
            files.make_folder(self.spark, marker_path)

    def _unseen(self, pages: DataFrame) -> DataFrame | None:
        """Return the pages not yet in ``page_log``, or None if there are none.

        New page IDs are computed once, without reading the HTML. IDs increase with arrival order,
        so filtering on their range lets later scans skip the files of older pages.
        """
        if (start_date := first_day(pages)) is None:
            return None
        if not self.page_log.batches():
            return pages
        logged_pages = self.page_log.read_since(start_date)
        new_ids = materialize(
            pages.select("page_id")
            .distinct()
            .join(logged_pages, "page_id", "left_anti")
        )
        min_id, max_id = new_ids.agg(F.min("page_id"), F.max("page_id")).first()
        if min_id is None:
            return None
        pages_in_range = pages.filter(F.col("page_id").between(min_id, max_id))
        return lookup(pages_in_range, new_ids, ["page_id"], "left_semi")

    def _run_batch(self, pages: DataFrame, batch_id: int) -> None:
        """Process one batch of pages idempotently. A retry completes a partially written batch."""
        with cached(self.kind.check(with_tables(pages))) as checked_pages:
            run_concurrently(self.spark, checked_pages.count, self._take_over)
            last_polls = self.last_polls.read(before=batch_id)
            self.page_log.write(self._screen(checked_pages, last_polls), batch_id)

            log = self.page_log.read_batch(batch_id)
            polls = checked_pages.join(log.select("page_id", "outcome"), "page_id")
            *_, commit = run_concurrently(
                self.spark,
                lambda: self._process(polls.filter(intake.is_poll()), batch_id),
                lambda: self._set_aside(pages, log.filter(~intake.is_poll()), batch_id),
                lambda: self.last_polls.prepare(
                    intake.update_last_polls(last_polls, log), batch_id
                ),
            )
        commit()

    def _set_aside(self, pages: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        """Quarantine rejected pages.

        Few pages are rejected, so rereading their HTML is cheaper than caching it for all pages.
        """
        reasons = rejected.select("page_id", F.col("outcome").alias("reason"))
        with_html = lookup(pages, reasons, ["page_id"]).dropDuplicates(["page_id"])
        self.quarantine.write(get_rejected_pages(with_html, self.kind), batch_id)

    def _take_over(self) -> None:
        """Bootstrap the job's state from pre-existing data, unless it is already initialized."""

    def _screen(self, checked_pages: DataFrame, last_polls: DataFrame) -> DataFrame:
        """Assign an ``outcome`` to each checked page."""
        return intake.classify_pages(checked_pages, last_polls)

    @abstractmethod
    def _process(self, polls: DataFrame, batch_id: int) -> None:
        """Write the job's outputs for the pages classified as polls."""
