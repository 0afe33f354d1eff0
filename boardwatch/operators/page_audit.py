"""Audit captured pages: table contents, ingestion rejections and header drift.

Input pages must already have a ``tables`` column; see ``sources.html_tables``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions import cells
from boardwatch.operators import listing_pages, trend_pages
from boardwatch.operators.sequences import with_lag_lead


@dataclass(frozen=True)
class PageKind:
    """Table selection and validation rules for one kind of page."""

    name: str
    tables_needed: int
    unwanted_headers: tuple[str, ...]
    selected_positions: Callable[[Column], Column]
    check: Callable[..., DataFrame]

    @property
    def label(self) -> Column:
        """The name as a literal ``kind`` column."""
        return F.lit(self.name).alias("kind")


TREND = PageKind(
    name="trend",
    tables_needed=1,
    unwanted_headers=trend_pages.UNWANTED_HEADERS,
    selected_positions=trend_pages.selected_positions,
    check=trend_pages.boards,
)
LISTING = PageKind(
    name="listing",
    tables_needed=2,
    unwanted_headers=listing_pages.EXCLUDED_HEADERS,
    selected_positions=listing_pages.selected_positions,
    check=listing_pages.listings,
)


def explode_page_tables(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Explode pages into one row per ``table``, flagging those ``selected`` for this page kind."""
    return (
        pages.withColumn("chosen", kind.selected_positions(F.col("tables")))
        .select(
            "page_id", "chosen", F.posexplode("tables").alias("table_index", "table")
        )
        .select(
            kind.label,
            "page_id",
            F.col("table_index").cast("long"),
            "table",
            F.array_contains("chosen", F.col("table_index")).alias("selected"),
        )
    )


def table_catalogue(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return each table's class, row counts and ``selected`` flag."""
    return explode_page_tables(pages, kind).select(
        "kind",
        "page_id",
        "table_index",
        "table.table_class",
        F.size("table.header_rows").cast("long").alias("header_rows"),
        F.size("table.body_rows").cast("long").alias("body_rows"),
        "selected",
    )


def table_headers(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return each table's raw and normalized headers."""
    headers = cells.last_header_row(F.col("table"))
    return explode_page_tables(pages, kind).select(
        "kind",
        "page_id",
        "table_index",
        headers.alias("headers"),
        cells.normalize_headers(headers).alias("normalized_headers"),
    )


def table_rows(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return every table's body rows as ``cells`` with their ``headers``."""
    table_key = ("kind", "page_id", "table_index")
    return (
        explode_page_tables(pages, kind)
        .withColumn("headers", cells.last_header_row(F.col("table")))
        .select(
            *table_key,
            "headers",
            F.posexplode("table.body_rows").alias("row_pos", "cells")
        )
        .select(*table_key, F.col("row_pos").cast("long"), "headers", "cells")
    )


def wanted_cells(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return the selected tables' rows without excluded columns. Unknown columns pass through."""
    table_key = ("kind", "page_id", "table_index")
    included_indices = F.col("kept")
    return (
        explode_page_tables(pages, kind)
        .filter("selected")
        .withColumn(
            "headers", cells.normalize_headers(cells.last_header_row(F.col("table")))
        )
        .withColumn(
            "kept",
            cells.column_indices_excluding(F.col("headers"), kind.unwanted_headers),
        )
        .withColumn("headers", cells.select_cells(F.col("headers"), included_indices))
        .select("*", F.posexplode("table.body_rows").alias("row_pos", "cells"))
        .withColumn("cells", cells.select_cells(F.col("cells"), included_indices))
        .select(*table_key, F.col("row_pos").cast("long"), "headers", "cells")
    )


def get_rejected_pages(checked_pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return pages with a rejection ``reason``, including their HTML for repair and replay."""
    return checked_pages.filter(F.col("reason").isNotNull()).select(
        kind.label, "page_id", "feed", "time_fetched", "reason", "html"
    )


def header_drift(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Return pages whose selected tables' headers differ from those on the feed's previous page."""

    def get_headers(position: Column) -> Column:
        return cells.normalize_headers(cells.last_header_row(F.get("tables", position)))

    selected_positions = kind.selected_positions(F.col("tables"))
    headers = F.flatten(F.transform(selected_positions, get_headers)).alias("headers")
    complete_pages = pages.filter(F.size(selected_positions) == kind.tables_needed)
    layouts = complete_pages.select("page_id", "feed", "time_fetched", headers)
    lag_cols = {"prev_page_id": "page_id", "prev_headers": "headers"}
    return (
        with_lag_lead(layouts, ["feed"], ["time_fetched", "page_id"], lag_cols)
        .filter(F.col("headers") != F.col("prev_headers"))
        .select(kind.label, "*")
    )
