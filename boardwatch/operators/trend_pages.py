"""Parse captured trend pages into snapshot rows.

Input pages must already have a ``tables`` column; see ``sources.html_tables``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions import cells
from boardwatch.functions.arithmetic import array_sum, pct_share
from boardwatch.functions.names import clean_player_name, extract_team_position
from boardwatch.functions.times import nearest_second
from boardwatch.rules import LayoutOverrides

# The CSS class that identifies the board among a page's tables, followed by its normalized headers:
# required, optional and excluded.
BOARD_CLASS = "Tst-table Table"
REQUIRED_COLUMNS = ("player", "adds", "total")
OPTIONAL_COLUMNS = ("drops",)
UNWANTED_HEADERS = ("trades", "adds drops")


def selected_positions(tables: Column) -> Column:
    """Return the board's index in ``tables`` as an array, which is empty if there is no board."""
    is_board = F.transform(
        tables, lambda table: table["table_class"].contains(BOARD_CLASS)
    )
    return F.array_compact(F.array(cells.first_true_index(is_board)))


def boards(pages: DataFrame, repairs: LayoutOverrides = LayoutOverrides()) -> DataFrame:
    """Extract and validate each page's board, adding its ``body`` and the index of each column.

    ``reason`` is the rejection reason, or null for a valid page. ``poll_time`` is the fetch time
    rounded to the nearest second, which is the timestamp the snapshot is stored under.
    """
    tables, board = F.col("tables"), F.col("board")

    def resolve_column_index(headers: Column, name: str) -> Column:
        return F.coalesce(
            *(cells.find_column_index(headers, h) for h in repairs.headers_for(name))
        )

    def has_required_columns(table: Column) -> Column:
        headers = cells.strip_icons(cells.last_header_row(table))
        indices = F.array(
            *(resolve_column_index(headers, name) for name in REQUIRED_COLUMNS)
        )
        return F.forall(indices, F.isnotnull)

    board_index = F.get(selected_positions(tables), 0)
    if repairs.any_table:
        board_index = F.coalesce(
            board_index,
            cells.first_true_index(F.transform(tables, has_required_columns)),
        )
    column_indices = {
        f"{name}_at": resolve_column_index(F.col("headers"), name)
        for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    }
    required_indices = F.array(*(f"{name}_at" for name in REQUIRED_COLUMNS))
    rejection_reason = (
        F.when(~F.col("has_html"), "no_html")
        .when(board.isNull(), "no_table")
        .when(F.col("body").isNull(), "oversized_span")
        .when(F.exists(required_indices, F.isnull), "missing_column")
        .when(F.size("body") == 0, "no_rows")
    )
    return (
        pages.withColumn("board", F.get(tables, board_index))
        .withColumn("headers", cells.strip_icons(cells.last_header_row(board)))
        .withColumns({"body": board["body_rows"], **column_indices})
        .withColumns(
            {"reason": rejection_reason, "poll_time": nearest_second("time_fetched")}
        )
        .drop("tables", "board", "headers")
    )


def get_cell(name: str, row: Column | str = "row") -> Column:
    """Return the text in the named column of a board row."""
    return F.get(row, F.col(f"{name}_at"))


def counts(name: str) -> Column:
    """Parse the named board column into an array of counts, in page order."""
    return F.transform("body", lambda row: cells.parse_count(get_cell(name, row)))


def extract_ranked_rows(page_boards: DataFrame) -> DataFrame:
    """Explode each valid board into ``row`` arrays of cell text, with ``buzz_index`` as the 1-based rank."""
    valid_body = F.when(F.col("reason").isNull(), F.col("body"))
    return (
        page_boards.select("*", F.posexplode(valid_body).alias("buzz_index", "row"))
        .withColumn("buzz_index", F.col("buzz_index").cast("long") + 1)
        .drop("html", "body")
    )


def parse_snapshot_rows(page_boards: DataFrame) -> DataFrame:
    """Parse valid boards into cleaned, typed rows. Cells that cannot be parsed become null."""
    transactions = array_sum(counts("total")).cast("double")
    count_columns = {
        name: cells.parse_count(get_cell(name)) for name in ("drops", "adds", "total")
    }
    return (
        extract_ranked_rows(page_boards.withColumn("transactions", transactions))
        .withColumns(count_columns)
        .select(
            "page_id",
            "buzz_index",
            "feed",
            F.col("poll_time").alias("time_fetched"),
            clean_player_name(get_cell("player")).alias("player"),
            extract_team_position(get_cell("player")).alias("team_position"),
            "drops",
            "adds",
            pct_share(F.col("adds"), F.col("transactions")).alias("pct_of_total_adds"),
            "total",
        )
    )
