"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from boardwatch.plans import buzz, catalogue, free_agents, leaderboards, rates, streams
from tests.support import assert_rows_equal, run_sql

QUERIES = catalogue.all_queries()

# A batch query's reference SQL is named <QUERY_NAME>_SQL. A streaming query reuses the SQL of
# its batch equivalent, if it has one.
SQL_STATEMENTS = {
    **{
        name: sql
        for name, query in QUERIES.items()
        if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    },
    "stream_counter_rates": rates.COUNTER_RATES_SQL,
    "stream_daily_leaders": leaderboards.TOP_DAILY_ADDS_SQL,
    "stream_daily_rate_leaders": streams.CLOSED_DAY_RATE_LEADERS_SQL,
    "stream_buzz_alerts": buzz.BUZZ_ALERTS_SQL,
    "stream_buzz_episodes": streams.BUZZ_EPISODES_SQL,
    "stream_cooldown_alerts": free_agents.COOLDOWN_ALERTS_SQL,
    "stream_still_available": streams.STILL_AVAILABLE_SQL,
    "stream_alert_repair": streams.REPAIRED_ALERTS_SQL,
    "stream_late_rows": streams.LATE_ROWS_SQL,
    "stream_feed_silences": streams.FEED_SILENCES_SQL,
}

MOST_ADDED_ORDER_BY = "max_daily_adds DESC, max_daily_apm DESC, player NULLS FIRST"
SORTED_REPORTS = {
    "buzz_today": (buzz.BUZZ_TODAY_SQL, MOST_ADDED_ORDER_BY),
    "buzz_report": (buzz.BUZZ_SUMMARY_SQL, f"date DESC, {MOST_ADDED_ORDER_BY}"),
    "top_daily_adds": (
        leaderboards.TOP_DAILY_ADDS_SQL,
        "date DESC, max_adds DESC NULLS LAST, player NULLS FIRST",
    ),
    "top_daily_rate": (
        leaderboards.TOP_DAILY_RATE_SQL,
        "daily_max_adds_per_minute DESC, player, date, time_fetched",
    ),
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_messy_data(spark, messy_dir, name):
    result = QUERIES[name](spark, messy_dir)
    expected = run_sql(messy_dir, SQL_STATEMENTS[name])
    expected_rows = expected.fetchall()
    assert expected_rows and result.columns == expected.columns
    assert_rows_equal(result, expected_rows)


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_has_expected_sort_order(spark, sample_dir, name):
    sql, order_by = SORTED_REPORTS[name]
    expected = run_sql(
        sample_dir, f"SELECT * FROM ({sql}) ORDER BY feed, {order_by}"
    ).fetchall()
    assert [
        tuple(row) for row in QUERIES[name](spark, sample_dir).collect()
    ] == expected
