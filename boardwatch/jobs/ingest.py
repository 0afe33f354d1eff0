"""Ingest trend and listing pages in a single batch, quarantining invalid pages and rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators import free_agents, intake, listing_pages, trend_pages
from boardwatch.operators.page_audit import LISTING, TREND, PageKind, get_rejected_pages
from boardwatch.rules import FreeAgentRule, LayoutOverrides
from boardwatch.session import materialize
from boardwatch.sources import schemas
from boardwatch.sources.html_tables import with_tables
from boardwatch.sources.tables import AppendTable

_PAGE_KEY = ["kind", "page_id"]


class Quarantine:
    """Store rejected ``pages`` and listing ``rows``, deduplicated and with rejection reasons.

    A replay writes recovered rows to ``board_rows`` and ``candidates``, and records their pages in
    ``released``. A poll job's folder can also be used as a quarantine.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.pages = AppendTable(
            spark, f"{folder}/page_quarantine", schemas.PAGE_QUARANTINE
        )
        self.rows = AppendTable(
            spark, f"{folder}/row_quarantine", schemas.ROW_QUARANTINE
        )
        self.released = AppendTable(
            spark, f"{folder}/released_pages", "kind string, page_id long"
        )
        self.board_rows = AppendTable(
            spark, f"{folder}/recovered_boards", schemas.BOARD_ROWS
        )
        self.candidates = AppendTable(
            spark, f"{folder}/recovered_candidates", schemas.CANDIDATES
        )

    def held_pages(self) -> DataFrame:
        """Return the pages still in quarantine, with their HTML and rejection reason."""
        return self.pages.read().join(self.released.read(), _PAGE_KEY, "left_anti")

    def keep_pages(self, rejected_pages: DataFrame) -> None:
        """Quarantine the output of ``get_rejected_pages``, skipping pages already stored."""
        self.pages.append_new(rejected_pages, _PAGE_KEY)

    def keep_malformed(self, listings: DataFrame) -> None:
        """Quarantine listing rows whose player name cannot be abbreviated."""
        malformed_rows = free_agents.malformed_rows(listings)
        self.rows.append_new(malformed_rows, ["feed", "time_fetched", "row_pos"])

    def replay(
        self, overrides: LayoutOverrides, rule: FreeAgentRule = FreeAgentRule()
    ) -> None:
        """Reprocess quarantined pages with ``overrides`` and release those that pass validation.

        Pages are released last and appends are idempotent per page, so a rerun completes an
        interrupted replay. Pages rejected for a late or duplicate timestamp stay quarantined.
        """
        retryable_pages = self.held_pages().filter(
            ~F.col("reason").isin(intake.LATE, intake.SAME_TIME)
        )

        def get_valid_pages(kind: PageKind) -> DataFrame:
            pages = retryable_pages.filter(F.col("kind") == kind.name).drop("reason")
            return materialize(kind.check(with_tables(pages), overrides)).filter(
                F.isnull("reason")
            )

        boards = get_valid_pages(TREND)
        listings = get_valid_pages(LISTING)
        listing_rows = listing_pages.extract_listing_rows(listings)
        self.board_rows.append_new(trend_pages.parse_snapshot_rows(boards), ["page_id"])
        self.candidates.append_new(_select_candidates(listing_rows, rule), ["page_id"])
        self.keep_malformed(listing_rows)
        self.released.write(boards.select(_PAGE_KEY).union(listings.select(_PAGE_KEY)))

    def replay_report(self) -> DataFrame:
        """Left-join all pages ever quarantined to their recovered rows, with a ``recovered`` flag."""
        boards = self.board_rows.read().select(TREND.label, "*")
        boards = boards.withColumnsRenamed({"buzz_index": "position", "player": "name"})
        candidates = self.candidates.read().select(LISTING.label, "*")
        recovered_rows = boards.unionByName(
            candidates.withColumnRenamed("row_pos", "position"), True
        )
        value_columns = recovered_rows.drop(*_PAGE_KEY, "feed", "time_fetched").columns
        return (
            self.pages.read()
            .join(
                self.released.read().withColumn("released", F.lit(True)),
                _PAGE_KEY,
                "left",
            )
            .join(
                recovered_rows.drop("feed").withColumnRenamed("time_fetched", "polled"),
                _PAGE_KEY,
                "left",
            )
            .withColumn("time_fetched", F.coalesce("polled", "time_fetched"))
            .withColumn("recovered", F.isnotnull("released"))
            .select(*_PAGE_KEY, "feed", "time_fetched", "recovered", *value_columns)
        )


def _validate_pages(
    pages: DataFrame, kind: PageKind, quarantine: Quarantine
) -> DataFrame:
    rejected_html = F.when(F.col("reason").isNotNull(), F.col("html"))
    validated_pages = kind.check(with_tables(pages, keep_html=True))
    validated_pages = materialize(validated_pages.withColumn("html", rejected_html))
    quarantine.keep_pages(get_rejected_pages(validated_pages, kind))
    return validated_pages


def ingest_trend_pages(pages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return the snapshot rows from all valid trend pages. Each page is parsed once."""
    return trend_pages.parse_snapshot_rows(_validate_pages(pages, TREND, quarantine))


def ingest_listing_pages(
    pages: DataFrame, quarantine: Quarantine, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return the alert candidates from all valid listing pages. Each page is parsed once."""
    listing_rows = listing_pages.extract_listing_rows(
        _validate_pages(pages, LISTING, quarantine)
    )
    quarantine.keep_malformed(listing_rows)
    return _select_candidates(listing_rows, rule)


def _select_candidates(listing_rows: DataFrame, rule: FreeAgentRule) -> DataFrame:
    candidates = free_agents.with_short_names(listing_rows).filter(
        free_agents.is_candidate(rule)
    )
    return candidates.select(
        "page_id", "row_pos", "feed", "time_fetched", "name", "pct_rost"
    )
