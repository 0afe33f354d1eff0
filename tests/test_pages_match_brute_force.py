"""Test page queries against a brute-force reference that processes pages and polls sequentially."""

import numpy as np
import pytest

from boardwatch.plans import pages, streams
from boardwatch.plans.free_agents import LEDGER_CSV_READ_SQL
from boardwatch.sources import inputs
from tests import brute_force as slow
from tests.support import assert_rows_equal, read_records, run_sql

EXCLUDED_HEADERS = {
    "trend": ("trades", "adds drops"),
    "listing": ("action", "opp", "status"),
}


@pytest.fixture(scope="session")
def captured(data_dir):
    sources = {"trend": inputs.TREND_PAGES, "listing": inputs.LISTING_PAGES}
    return {
        kind: slow.distinct(read_records(data_dir, table))
        for kind, table in sources.items()
    }


@pytest.fixture(scope="session")
def all_tables(captured):
    """Return ((kind, page_id, table_index), table, is_selected) for each HTML table."""
    return [
        ((kind, page["page_id"], index), table, index in slow.selected(kind, tables))
        for kind, page_records in captured.items()
        for page in page_records
        for tables in [slow.tables(page["html"])]
        for index, table in enumerate(tables)
    ]


def to_stored_rows(rows, columns):
    def round_share_to_float32(row):
        share = row["pct_of_total_adds"]
        return {**row, "pct_of_total_adds": share and float(np.float32(share))}

    return [[round_share_to_float32(row)[column] for column in columns] for row in rows]


def test_table_catalogue(spark, data_dir, all_tables):
    expected = [
        (*key, css_class, len(head), len(body), is_selected)
        for key, (css_class, head, body), is_selected in all_tables
    ]
    assert_rows_equal(pages.html_table_select(spark, data_dir), expected)


def test_table_rows(spark, data_dir, all_tables):
    expected = [
        (*key, position, slow.get_headers(table), cells)
        for key, table, _ in all_tables
        for position, cells in enumerate(table[2])
    ]
    assert_rows_equal(pages.html_table_rows(spark, data_dir), expected)


def test_headers(spark, data_dir, all_tables):
    expected = [
        (*key, slow.get_headers(table), slow.normalize_headers(table))
        for key, table, _ in all_tables
    ]
    assert_rows_equal(pages.normalize_headers(spark, data_dir), expected)
    assert_rows_equal(
        pages.flatten_headers(spark, data_dir), [row[:-1] for row in expected]
    )


def test_drops_excluded_columns(spark, data_dir, all_tables):
    expected = []
    for key, table, is_selected in all_tables:
        headers = slow.normalize_headers(table)
        keep_indices = [
            i
            for i, header in enumerate(headers)
            if header not in EXCLUDED_HEADERS[key[0]]
        ]
        for position, cells in enumerate(table[2] if is_selected else []):
            values = [slow.get_or_none(cells, i) for i in keep_indices]
            expected.append(
                (*key, position, [headers[i] for i in keep_indices], values)
            )
    assert_rows_equal(pages.drop_columns(spark, data_dir), expected)


def test_zip_tables(spark, data_dir, captured):
    expected = []
    for page in captured["listing"]:
        headers, rows = slow.parse_listing_page(page)
        keep_indices = [
            i
            for i, header in enumerate(headers)
            if header not in EXCLUDED_HEADERS["listing"]
        ]
        columns = [
            "pct_rost" if headers[i] == "%rost" else headers[i] for i in keep_indices
        ]
        for position, cells in enumerate(rows):
            values = [cells[i] for i in keep_indices]
            poll_key = (page["feed"], page["time_fetched"])
            expected.append((page["page_id"], position, *poll_key, columns, values))
    assert_rows_equal(pages.zip_tables(spark, data_dir), expected)


def test_typed_listings(spark, data_dir, captured):
    expected = []
    for page in captured["listing"]:
        headers, rows = slow.parse_listing_page(page)
        for position, cells in enumerate(rows):
            get_cell = dict(zip(headers, cells)).get
            raw_values = [get_cell(header) for header in ("%rost", "+/-", "pts")]
            parsed_values = [
                None if value in (None, "--") else float(value) for value in raw_values
            ]
            row = (page["page_id"], position, page["feed"], page["time_fetched"])
            expected.append(
                (*row, get_cell("player"), get_cell("type"), *parsed_values)
            )
    assert_rows_equal(pages.typed_listings(spark, data_dir), expected)


def test_page_rejects(spark, data_dir, captured):
    expected = [
        (kind, page["page_id"], page["feed"], page["time_fetched"], parse(page))
        for kind, parse in (("trend", slow.board), ("listing", slow.candidates))
        for page in captured[kind]
        if isinstance(parse(page), str)
    ]
    assert_rows_equal(pages.page_rejects(spark, data_dir), expected)


def test_header_drift(spark, data_dir, captured):
    expected, last_seen = [], {}
    for kind, required_table_count in (("trend", 1), ("listing", 2)):
        for page in captured[kind]:
            tables = slow.tables(page["html"])
            selected_indices = slow.selected(kind, tables)
            if len(selected_indices) == required_table_count:
                headers = [
                    header
                    for i in selected_indices
                    for header in slow.normalize_headers(tables[i])
                ]
                previous = last_seen.get((kind, page["feed"]))
                last_seen[kind, page["feed"]] = (page["page_id"], headers)
                if previous and previous[1] != headers:
                    poll_key = (page["feed"], page["time_fetched"])
                    expected.append(
                        (kind, page["page_id"], *poll_key, headers, *previous)
                    )
    assert_rows_equal(pages.header_drift(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        pages.trend_ingest,
        pages.page_rank,
        pages.stamp_fetch_time,
        pages.extract_team_position,
        pages.clean_player_name,
    ],
)
def test_board_rows(spark, data_dir, captured, query):
    result = query(spark, data_dir)
    boards = [
        rows for rows in map(slow.board, captured["trend"]) if not isinstance(rows, str)
    ]
    expected = [
        [row[column] for column in result.columns] for rows in boards for row in rows
    ]
    assert_rows_equal(result, expected)


def test_free_agent_ingest(spark, data_dir, captured):
    expected = [
        (page["page_id"], position, page["feed"], page["time_fetched"], name, share)
        for page in captured["listing"]
        if not isinstance(slow.candidates(page), str)
        for position, name, share in slow.candidates(page)
    ]
    assert_rows_equal(pages.free_agent_ingest(spark, data_dir), expected)


def test_history_append(spark, data_dir, captured):
    appended, _ = slow.simulate_trend_job(
        captured["trend"], read_records(data_dir, inputs.HISTORY)
    )
    result = pages.history_append(spark, data_dir)
    assert_rows_equal(result, to_stored_rows(appended, result.columns))


def test_late_pages_backfill(spark, data_dir, captured):
    backfilled = slow.backfill_late_snapshots(
        captured["trend"], read_records(data_dir, inputs.HISTORY)
    )
    result = pages.late_pages_backfill(spark, data_dir)
    assert backfilled
    assert_rows_equal(result, to_stored_rows(backfilled, result.columns))


def test_listing_append(spark, data_dir, captured):
    valid_pages = [
        page
        for page in captured["listing"]
        if not isinstance(slow.candidates(page), str)
    ]
    first_page_by_poll = {
        (page["feed"], page["time_fetched"]): page for page in reversed(valid_pages)
    }
    expected = []
    for poll_key, page in first_page_by_poll.items():
        headers, rows = slow.parse_listing_page(page)
        for position, cells in enumerate(rows):
            get_cell = dict(zip(headers, cells)).get
            share = slow.share(get_cell("%rost"))
            expected.append(
                (*poll_key, position, get_cell("player"), get_cell("type"), share)
            )
    assert_rows_equal(pages.listing_append(spark, data_dir), expected)


def test_stream_changed_snapshots(spark, data_dir, captured):
    appended, _ = slow.simulate_trend_job(captured["trend"])
    result = streams.stream_changed_snapshots(spark, data_dir)
    assert_rows_equal(result, to_stored_rows(appended, result.columns))


def test_trend_poll_run(spark, data_dir, captured):
    history = read_records(data_dir, inputs.HISTORY)
    ledger = read_records(data_dir, inputs.BUZZ_LEDGER)
    _, alerts = slow.simulate_trend_job(captured["trend"], history, ledger)
    assert alerts
    assert_rows_equal(pages.trend_poll_run(spark, data_dir), alerts)


def test_free_agent_poll_run(spark, data_dir, captured):
    ledgers = {
        file["feed"]: [] for file in read_records(data_dir, inputs.COOLDOWN_FILES)
    }
    entries = run_sql(data_dir, LEDGER_CSV_READ_SQL).filter("valid")
    for feed, name, time in entries.select("feed, name, time_fetched").fetchall():
        ledgers[feed].append((name, time))
    alerts = slow.simulate_free_agent_job(captured["listing"], ledgers)
    assert_rows_equal(pages.free_agent_poll_run(spark, data_dir), alerts)


def test_collated_alert_run_is_idempotent(spark, messy_dir, tmp_path):
    tables = (inputs.HISTORY, inputs.TREND_PAGES, inputs.BUZZ_LEDGER)
    alerts = slow.simulate_collated_trend_job(
        *(read_records(messy_dir, table) for table in tables)
    )
    assert alerts
    for _ in range(2):
        assert_rows_equal(
            pages.collated_alert_run(spark, messy_dir, tables=str(tmp_path)), alerts
        )
