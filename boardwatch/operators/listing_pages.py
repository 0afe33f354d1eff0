"""Parse captured free-agent pages into listing rows.

A listing is split across the page's first two tables: names on the left, statistics on the right.
Both are stored in the same page row, so combining them needs no shuffle. Input pages must already
have a ``tables`` column; see ``sources.html_tables``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions import cells
from boardwatch.rules import LayoutOverrides

# Lowercase listing headers: two required for alerts, one optional header stored if present, and
# those excluded from the output.
PLAYER_HEADER = "player"
SHARE_HEADER = "%rost"
TYPE_HEADER = "type"
EXCLUDED_HEADERS = ("action", "opp", "status")

# Reporting columns: output name -> (source header, data type).
TYPED_COLUMNS = {
    "player": ("player", "string"),
    "agent_type": ("type", "string"),
    "pct_rost": ("pct_rost", "double"),
    "rost_change": ("+/-", "double"),
    "points": ("pts", "double"),
}

TABLE_SIDES = ("left", "right")


def selected_positions(tables: Column) -> Column:
    """Return the indices of the left and right listing tables, where present in ``tables``."""
    return F.slice(F.array(F.lit(0), F.lit(1)), 1, F.size(tables))


def _with_paired_tables(pages: DataFrame) -> DataFrame:
    """Add each side's headers and a ``body`` column that zips their rows by position."""
    tables = {side: F.get("tables", index) for index, side in enumerate(TABLE_SIDES)}
    headers = {
        f"{side}_headers": cells.last_header_row(table)
        for side, table in tables.items()
    }
    body = F.arrays_zip(
        *(table["body_rows"].alias(side) for side, table in tables.items())
    )
    return pages.withColumns({**headers, "body": body}).drop("tables")


def zip_tables(
    pages: DataFrame, unwanted: Sequence[str] = EXCLUDED_HEADERS
) -> DataFrame:
    """Return listing rows as raw ``cells`` and lowercase ``headers``, excluding ``unwanted`` columns."""
    headers = {side: F.transform(f"{side}_headers", F.lower) for side in TABLE_SIDES}
    indices = {
        f"{side}_kept": cells.column_indices_excluding(headers[side], unwanted)
        for side in TABLE_SIDES
    }

    def select_included(values: Mapping[str, Column] | Column) -> Column:
        return F.concat(
            *(
                cells.select_cells(values[side], F.col(f"{side}_kept"))
                for side in TABLE_SIDES
            )
        )

    def rename_header(header: Column) -> Column:
        return F.when(header == SHARE_HEADER, "pct_rost").otherwise(header)

    return (
        _with_paired_tables(pages)
        .withColumns(indices)
        .withColumn("headers", F.transform(select_included(headers), rename_header))
        .select("*", F.posexplode("body").alias("row_pos", "row"))
        .withColumns(
            {
                "row_pos": F.col("row_pos").cast("long"),
                "cells": select_included(F.col("row")),
            }
        )
        .select("page_id", "row_pos", "feed", "time_fetched", "headers", "cells")
    )


def parse_typed_listings(
    pages: DataFrame, columns: Mapping[str, tuple[str, str]] = TYPED_COLUMNS
) -> DataFrame:
    """Parse listing rows into a fixed schema, regardless of page layout.

    ``columns`` maps each output column to its header (as returned by ``zip_tables``) and data type.
    """
    typed_cols = (
        cells.get_typed_cell(F.col("headers"), F.col("cells"), *spec).alias(name)
        for name, spec in columns.items()
    )
    return (
        zip_tables(pages, unwanted=()).select("*", *typed_cols).drop("headers", "cells")
    )


def listings(
    pages: DataFrame, repairs: LayoutOverrides = LayoutOverrides()
) -> DataFrame:
    """Validate each page, adding its zipped ``body`` and the positions of the columns to extract.

    ``reason`` holds the rejection reason. It is null for valid pages, including those with no rows.
    """
    headers = {"player": PLAYER_HEADER, "share": SHARE_HEADER, "type": TYPE_HEADER}

    def locate_column(side: str, header: str) -> Column:
        position = cells.find_column_index(F.col(f"{side}_headers"), header).alias(
            "position"
        )
        return F.when(
            position.isNotNull(), F.struct(F.lit(side).alias("half"), position)
        )

    positions = {
        f"{column}_at": F.coalesce(
            *(
                locate_column(side, header)
                for header in repairs.headers_for(default)
                for side in TABLE_SIDES
            )
        )
        for column, default in headers.items()
    }
    reason = (
        F.when(~F.col("has_html"), "no_html")
        .when(~F.col("has_halves"), "no_table")
        .when(F.col("body").isNull(), "oversized_span")
        .when(F.isnull("player_at") | F.isnull("share_at"), "missing_column")
    )
    return (
        _with_paired_tables(
            pages.withColumn("has_halves", F.size("tables") >= len(TABLE_SIDES))
        )
        .withColumns(positions)
        .withColumns({"reason": reason, "poll_time": F.col("time_fetched")})
        .drop("has_halves", *(f"{side}_headers" for side in TABLE_SIDES))
    )


def _get_cell(column: str) -> Column:
    location = F.col(f"{column}_at")
    side_cells = F.when(location["half"] == "left", F.col("row.left")).otherwise(
        F.col("row.right")
    )
    return F.get(side_cells, location["position"])


def extract_listing_rows(page_listings: DataFrame) -> DataFrame:
    """Explode valid pages into rows that match the stored listing schema."""
    valid_body = F.when(F.col("reason").isNull(), F.col("body"))
    return page_listings.select(
        "*", F.posexplode(valid_body).alias("row_pos", "row")
    ).select(
        "page_id",
        F.col("row_pos").cast("long"),
        "feed",
        "time_fetched",
        _get_cell("player").alias("player"),
        _get_cell("type").alias("agent_type"),
        cells.parse_share(_get_cell("share")).alias("pct_rost"),
    )
