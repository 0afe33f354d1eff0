"""Queries on captured pages, from raw HTML tables to the two end-to-end poll jobs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions import names
from boardwatch.jobs import ingest
from boardwatch.jobs.free_agent_poll import FreeAgentPollJob, ListingsJob
from boardwatch.jobs.late_pages import recover_late_pages
from boardwatch.jobs.trend_poll import HistoryJob, TrendPollJob
from boardwatch.operators import buzz, listing_pages, page_audit, trend_pages
from boardwatch.operators.page_audit import LISTING, TREND, PageKind
from boardwatch.rules import BuzzRule, FreeAgentRule, LayoutOverrides
from boardwatch.session import get_work_folder
from boardwatch.sources.html_tables import with_tables
from boardwatch.sources.inputs import (
    BUZZ_LEDGER,
    COOLDOWN_FILES,
    FEEDS,
    HISTORY,
    LISTING_PAGES,
    TREND_PAGES,
)
from boardwatch.sources.ledger_csv import ledger_from_files

# By default, accept two header aliases that the sites have used, and tables with any CSS class.
DEFAULT_LAYOUT_OVERRIDES = LayoutOverrides(
    {"adds": "Added", "%rost": "%OWN"}, any_table=True
)


def _query_all_pages(
    spark: SparkSession,
    data_dir: str,
    query: Callable[[DataFrame, PageKind], DataFrame],
    keep_html: bool = False,
) -> DataFrame:
    trend_df, listing_df = (
        query(with_tables(table.read(spark, data_dir), keep_html), kind)
        for table, kind in ((TREND_PAGES, TREND), (LISTING_PAGES, LISTING))
    )
    return trend_df.unionByName(listing_df)


def _read_board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = with_tables(TREND_PAGES.read(spark, data_dir))
    return trend_pages.extract_ranked_rows(trend_pages.boards(pages))


def _create_quarantine(spark: SparkSession, tables: str | None) -> ingest.Quarantine:
    return ingest.Quarantine(spark, get_work_folder(spark, "quarantine", tables))


def html_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the HTML tables on each page and flag those selected for ingestion."""
    return _query_all_pages(spark, data_dir, page_audit.table_catalogue)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table rows into a common schema of headers and cell text."""
    return _query_all_pages(spark, data_dir, page_audit.table_rows)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's raw headers and the normalized headers used for matching."""
    return _query_all_pages(spark, data_dir, page_audit.table_headers)


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's column names, excluding the grouping rows of multi-level headers."""
    return normalize_headers(spark, data_dir).drop("normalized_headers")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the tables selected for ingestion, with unused columns dropped."""
    return _query_all_pages(spark, data_dir, page_audit.wanted_cells)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polls where a feed's columns were added, removed, renamed or reordered."""
    return _query_all_pages(spark, data_dir, page_audit.header_drift)


def _populate_quarantine(
    spark: SparkSession, data_dir: str, tables: str | None
) -> ingest.Quarantine:
    def find_rejected(pages: DataFrame, kind: PageKind) -> DataFrame:
        return page_audit.get_rejected_pages(kind.check(pages), kind)

    quarantine = _create_quarantine(spark, tables)
    quarantine.keep_pages(
        _query_all_pages(spark, data_dir, find_rejected, keep_html=True)
    )
    return quarantine


def page_rejects(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Quarantine rejected pages with their HTML and list each with its rejection reason."""
    return _populate_quarantine(spark, data_dir, tables).pages.read().drop("html")


def rejected_pages_replay(
    spark: SparkSession,
    data_dir: str,
    overrides: LayoutOverrides = DEFAULT_LAYOUT_OVERRIDES,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Quarantine rejected pages, replay them with ``overrides`` and return a per-page report."""
    quarantine = _populate_quarantine(spark, data_dir, tables)
    quarantine.replay(overrides, rule)
    return quarantine.replay_report()


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw player cell and 1-based rank for each row of every valid board."""
    player_cell = trend_pages.get_cell("player").alias("player_cell")
    return _read_board_rows(spark, data_dir).select(
        "page_id", "buzz_index", player_cell
    )


def stamp_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board row with its page's capture time and stored whole-second timestamp."""
    time_cols = (
        F.col("time_fetched").alias("time_captured"),
        F.col("poll_time").alias("time_fetched"),
    )
    return _read_board_rows(spark, data_dir).select(
        "page_id", "buzz_index", "feed", *time_cols
    )


def extract_team_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw player cell with its extracted team and positions."""
    team_position = names.extract_team_position(F.col("player_cell"))
    return page_rank(spark, data_dir).withColumn("team_position", team_position)


def clean_player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw player cell with its cleaned player name."""
    player = names.clean_player_name(F.col("player_cell"))
    return page_rank(spark, data_dir).withColumn("player", player)


def zip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing page's two tables on row position, keeping pass-through columns."""
    return listing_pages.zip_tables(with_tables(LISTING_PAGES.read(spark, data_dir)))


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all listing rows into typed columns, including points and roster share changes."""
    return listing_pages.parse_typed_listings(
        with_tables(LISTING_PAGES.read(spark, data_dir))
    )


def trend_ingest(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Ingest trend pages as cleaned, typed, ranked snapshot rows, quarantining rejected pages."""
    return ingest.ingest_trend_pages(
        TREND_PAGES.read(spark, data_dir), _create_quarantine(spark, tables)
    )


def free_agent_ingest(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Ingest highly rostered free agents from listings, quarantining invalid pages and rows."""
    pages = LISTING_PAGES.read(spark, data_dir)
    return ingest.ingest_listing_pages(pages, _create_quarantine(spark, tables), rule)


def history_append(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Append changed trend snapshots to the history and read back the stored rows."""
    folder = get_work_folder(spark, "history-append", tables)
    job = HistoryJob(spark, folder, HISTORY.read(spark, data_dir))
    job.run(TREND_PAGES.read(spark, data_dir))
    return job.history.read().drop("time_stored", "fetch_date")


def late_pages_backfill(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Backfill gaps in the history from late-arriving pages and read back the stored rows."""
    pages = TREND_PAGES.read(spark, data_dir)
    history = HISTORY.read(spark, data_dir)
    backfilled = recover_late_pages(
        pages, history, get_work_folder(spark, "late-history", tables)
    )
    return backfilled.drop("time_stored", "fetch_date")


def listing_append(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Append parsed listings, deduplicated by poll, and read back the stored rows."""
    job = ListingsJob(spark, get_work_folder(spark, "listing-append", tables))
    job.run(LISTING_PAGES.read(spark, data_dir))
    return job.listings.read()


def trend_poll_run(
    spark: SparkSession,
    data_dir: str,
    rule: BuzzRule = BuzzRule(),
    tables: str | None = None,
) -> DataFrame:
    """Resume the trend job from the stored history and ledger, and return the new ledger rows."""
    job = TrendPollJob(
        spark,
        get_work_folder(spark, "trends", tables),
        FEEDS.read(spark, data_dir),
        rule,
        earlier_history=HISTORY.read(spark, data_dir),
        earlier_ledger=BUZZ_LEDGER.read(spark, data_dir),
    )
    job.run(TREND_PAGES.read(spark, data_dir))
    return job.ledger.read()


def collated_alert_run(
    spark: SparkSession,
    data_dir: str,
    rule: BuzzRule = BuzzRule(),
    tables: str | None = None,
) -> DataFrame:
    """Recompute trend alerts over stored and new polls, ignoring case and accents in names.

    A player's alerts are suppressed for the whole of any day on which they have an entry in the
    stored ledger.
    """
    job = TrendPollJob(
        spark,
        get_work_folder(spark, "collated-trends", tables),
        FEEDS.read(spark, data_dir),
        replace(rule, collated=True),
        earlier_ledger=buzz.truncate_ledger_to_day(BUZZ_LEDGER.read(spark, data_dir)),
    )
    job.replay_stored(HISTORY.read(spark, data_dir))
    job.run(TREND_PAGES.read(spark, data_dir))
    return job.ledger.read()


def free_agent_poll_run(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Resume the free-agent job from the stored ledger files and return the alerts it sends."""
    job = FreeAgentPollJob(
        spark,
        get_work_folder(spark, "leagues", tables),
        FEEDS.read(spark, data_dir),
        rule,
        earlier_ledger=ledger_from_files(COOLDOWN_FILES.read(spark, data_dir)),
    )
    job.run(LISTING_PAGES.read(spark, data_dir))
    return job.alerts.read().select(
        "feed", "time_fetched", "page_id", "reason", "names"
    )
