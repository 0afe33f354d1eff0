"""Test reports against hand-computed results on a small dataset with boundary values, ties and nulls."""

from datetime import date, timedelta
from itertools import product

import pytest

from boardwatch.jobs.ingest import Quarantine
from boardwatch.operators import rates, spells
from boardwatch.plans.catalogue import all_queries
from boardwatch.sources import inputs
from tests.support import (
    assert_rows_equal,
    at,
    observations,
    collect_sorted,
    write_inputs,
)

QUERIES = all_queries()
ANN, BO, CY = "Ann Lee", "Bo Roy", "Cy Fox"
BOS, DEN, NY = "Bos - PG,SG", "Den - PG", "NY - C"
JAN_1, JAN_2, JAN_8, JAN_15 = (date(2024, 1, day) for day in (1, 2, 8, 15))
TEN, ELEVEN, NOON, ONE, HALF_TWO = (
    at(f"01-01 {time}") for time in ("10:00", "11:00", "12:00", "13:00", "13:30")
)
NEXT_DAY = at("01-02 10:00")
MORNING = at("01-08 07:00")
WEEK_ON = at("01-08 11:00")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

# (feed, time, rank, player, team and positions, adds)
BOARD_ROWS = [
    ("a", TEN, 1, ANN, BOS, 0),
    ("a", TEN, 1, ANN, BOS, 0),
    ("a", TEN, 2, BO, NY, 0),
    ("a", TEN, 3, None, NY, 9),
    ("a", ELEVEN, 1, ANN, BOS, 600),
    ("a", ELEVEN, 3, None, NY, 4),
    ("a", ELEVEN, 11, BO, NY, 600),
    ("a", ONE, 1, ANN, DEN, 595),
    ("a", ONE, 2, BO, None, None),
    ("a", HALF_TWO, 1, ANN, DEN, 595),
    ("a", HALF_TWO, 2, CY, None, None),
    ("a", NEXT_DAY, 1, ANN, BOS, 30),
    ("b", ELEVEN, 1, ANN, None, 0),
]
LATE_WITH_BAD_TOTAL = ("b", NOON, 1, ANN, None, 0, 600, 599, NOON + HOUR + TICK)
LEDGER_CSV = """name,%rost,time_fetched
Ann L.,30,2024-01-05 07:00:00
Ann L.,30,2024-01-01 11:00:00
Bo R.,50,2024-01-01 11:00:00.000001
"""
INPUT_ROWS_BY_TABLE = {
    inputs.HISTORY: [
        *((*row[:5], 0, row[5], row[5], row[1] + HOUR) for row in BOARD_ROWS),
        LATE_WITH_BAD_TOTAL,
    ],
    inputs.LISTINGS: [
        ("l", ELEVEN, 0, ANN, "FA", 30.0),
        ("l", ELEVEN, 1, "Ann Long", "WA", 29.9),
        ("l", ELEVEN, 2, "Solo", "FA", 90.0),
        ("l", ELEVEN, 3, None, "FA", 90.0),
        ("l", WEEK_ON - TICK, 0, ANN, "FA", 40.0),
        ("l", WEEK_ON, 0, ANN, "FA", 41.26),
        ("l", WEEK_ON, 0, ANN, "FA", 41.26),
        ("l", WEEK_ON, 1, BO, "FA", 50.0),
        ("l", WEEK_ON, 2, "Ann Long", "FA", None),
        ("m", MORNING, 0, ANN, None, 35.0),
    ],
    inputs.FEEDS: [
        ("a", "trend", None, "me", "bot", [600, 655, 776, 1440, None]),
        ("l", "league", "a", "me", "bot", None),
    ],
    inputs.BUZZ_LEDGER: [
        ("a", ANN, TEN),
        ("a", ANN, TEN),
        ("a", ANN, NOON),
        ("a", None, NEXT_DAY),
    ],
    inputs.COOLDOWN_FILES: [("l", LEDGER_CSV)],
}
NO_MATCH = (None,) * 4

EXPECTED = {
    "cooldown_status": [
        ("l", 0, WEEK_ON, "Ann L.", ELEVEN, "expired", True),
        ("l", 1, WEEK_ON, "Bo R.", ELEVEN + TICK, "cooling", True),
        ("m", 0, MORNING, "Ann L.", None, "new", True),
    ],
    "hourly_adds": [
        ("a", ANN, TEN, 0, 0),
        ("a", ANN, ELEVEN, 600, 600),
        ("a", ANN, ONE, 600, 0),
        ("a", ANN, NEXT_DAY, 30, 30),
        ("a", BO, TEN, 0, 0),
        ("a", BO, ELEVEN, 600, 600),
        ("b", ANN, ELEVEN, 0, 0),
        ("b", ANN, NOON, 600, 600),
    ],
    "rolling_rate": [
        ("a", ANN, TEN, 0, 1, TEN, None),
        ("a", ANN, ELEVEN, 600, 2, TEN, 10.0),
        ("a", ANN, ONE, 595, 3, TEN, 595 / 180),
        ("a", ANN, HALF_TWO, 595, 3, ELEVEN, -5 / 150),
        ("a", ANN, NEXT_DAY, 30, 1, NEXT_DAY, None),
        ("a", BO, TEN, 0, 1, TEN, None),
        ("a", BO, ELEVEN, 600, 2, TEN, 10.0),
        ("b", ANN, ELEVEN, 0, 1, ELEVEN, None),
        ("b", ANN, NOON, 600, 2, ELEVEN, 10.0),
    ],
    "smoothed_rates": [
        ("a", ANN, ELEVEN, 10, 10.0),
        ("a", ANN, HALF_TWO, 0, 10 * 0.5**2.5),
        ("a", BO, ELEVEN, 10, 10.0),
        ("b", ANN, NOON, 10, 10.0),
    ],
    "counter_resets": [
        ("a", JAN_1, 0, 2, 10, None, ELEVEN),
        ("a", JAN_2, 1, 0, 0, None, None),
    ],
    "cross_feed_leaders": [
        (JAN_1, ANN, 1200, 2, "a", 1),
        (JAN_1, BO, 600, 1, "a", 2),
        (JAN_2, ANN, 30, 1, "a", 1),
    ],
    "team_position_adds": [
        (JAN_1, "all", None, None, 3, 1800),
        *((JAN_1, "team", team, None, 1, 600) for team in ("Bos", "NY", "unknown")),
        *(
            (JAN_1, "position", None, position, 1, 600)
            for position in ("PG", "SG", "C", "unknown")
        ),
        (JAN_1, "team_position", "Bos", "PG", 1, 600),
        (JAN_1, "team_position", "Bos", "SG", 1, 600),
        (JAN_1, "team_position", "NY", "C", 1, 600),
        (JAN_1, "team_position", "unknown", "unknown", 1, 600),
        (JAN_2, "all", None, None, 1, 30),
        (JAN_2, "team", "Bos", None, 1, 30),
        *((JAN_2, "position", None, position, 1, 30) for position in ("PG", "SG")),
        *(
            (JAN_2, "team_position", "Bos", position, 1, 30)
            for position in ("PG", "SG")
        ),
    ],
    "leaderboard_streaks": [("a", ANN, JAN_1, JAN_2, 2, 1, 630)],
    "alert_ledger_audit": [
        ("a", JAN_1, ANN, ELEVEN, 2, TEN, "repeated"),
        ("a", JAN_2, None, None, 1, NEXT_DAY, "unfounded"),
        ("b", JAN_1, ANN, NOON, 0, None, "missed"),
    ],
    "alert_threshold_sweep": [
        *(
            (feed, rate, rank, 1, 1, 1)
            for feed in "ab"
            for rate in (5, 10)
            for rank in (5, 10)
        ),
        *(("a", rate, 25, 2, 1, 1) for rate in (5, 10)),
        *(("b", rate, 25, 1, 1, 1) for rate in (5, 10)),
        *((*case, 0, 0, 0) for case in product("ab", (25, 50), (5, 10, 25))),
    ],
    "alert_follow_through": [
        ("a", JAN_1, ANN, ELEVEN, 600, 0, 1, 30),
        ("b", JAN_1, ANN, NOON, 600, 0, 1, None),
    ],
    "buzz_spread": [(JAN_1, ANN, 2, "a", ELEVEN, ELEVEN, NOON, 2)],
    "recipient_daily_digest": [
        ("me", JAN_1, 1, 1, 2, [ANN], ["Ann L."]),
        ("me", JAN_8, 0, 1, 1, [], ["Ann L.", "Bo R."]),
    ],
    "stale_feed_spells": [("a", ONE, HALF_TWO, 2, 1)],
    "snapshot_diff": [
        ("a", ELEVEN, BO, "moved", 11, 2),
        ("a", ONE, BO, "moved", 2, 11),
        ("a", HALF_TWO, BO, "left", None, 2),
        ("a", HALF_TWO, CY, "entered", 2, None),
        ("a", NEXT_DAY, CY, "left", None, 2),
    ],
    "top_ten_spells": [
        ("a", ANN, TEN, NEXT_DAY, 5, 1, None),
        ("a", BO, TEN, TEN, 1, 2, ELEVEN),
        ("a", BO, ONE, ONE, 1, 2, HALF_TWO),
        ("a", CY, HALF_TWO, HALF_TWO, 1, 2, NEXT_DAY),
        ("b", ANN, ELEVEN, NOON, 2, 1, None),
    ],
    "player_team_history": [
        ("a", ANN, 1, BOS, TEN, ONE, 2),
        ("a", ANN, 2, DEN, ONE, NEXT_DAY, 2),
        ("a", ANN, 3, BOS, NEXT_DAY, None, 1),
        ("a", BO, 1, NY, TEN, None, 2),
    ],
    "history_quality": [
        ("a", JAN_1, 10, 1, 2, 2, 0, 0, 4, 1, 0),
        ("a", JAN_2, 1, 0, 0, 0, 0, 0, 1, 0, 0),
        ("b", JAN_1, 2, 0, 0, 0, 1, 1, 2, 0, 0),
    ],
    "missed_polls": [("a", at("01-01 10:55"), TEN, ELEVEN)],
    "player_cooldown_alerts": [
        ("l", "Ann L.", ELEVEN, 30.0, 1),
        ("l", "Ann L.", WEEK_ON, 41.26, 2),
        ("l", "Bo R.", WEEK_ON, 50.0, 1),
        ("m", "Ann L.", MORNING, 35.0, 1),
    ],
    "abbreviation_collisions": [("l", "Ann L.", [ANN, "Ann Long"], 1, 2)],
    "availability_spells": [
        ("l", ANN, ELEVEN, WEEK_ON, 3, 41.26, None),
        ("l", "Solo", ELEVEN, ELEVEN, 1, 90.0, WEEK_ON - TICK),
        ("l", BO, WEEK_ON, WEEK_ON, 1, 50.0, None),
        ("m", ANN, MORNING, MORNING, 1, 35.0, None),
    ],
    "roster_share_movers": [(JAN_8, ANN, 2, 35, 5, 1)],
    "buzzing_free_agents": [("l", ELEVEN, ANN, "a", 10, ELEVEN, 30.0, "FA")],
    "free_agent_trend_lookup": [
        ("l", ELEVEN, 0, ANN, "a", ELEVEN, 1, 600, 10),
        ("l", WEEK_ON - TICK, 0, ANN, "a", *NO_MATCH),
        ("l", WEEK_ON, 0, ANN, "a", *NO_MATCH),
        ("l", WEEK_ON, 1, BO, "a", *NO_MATCH),
        ("m", MORNING, 0, ANN, None, *NO_MATCH),
    ],
}

# Each player's adds by day of January, for reports with multi-week lookback windows.
DAILY_ADDS = {
    ANN: {1: 10, 7: 20, 8: 30, 15: 50},
    BO: {1: 30, 8: 30, 9: 30, 15: 99},
    None: {1: 999},
}
EXPECTED_MULTI_WEEK = {
    "unusual_add_days": [("a", ANN, JAN_15, 50, 3, 20.0, 10.0, 3.0)],
    "weekly_leaders": [
        ("a", JAN_1, ANN, 30, 2, 1, None),
        ("a", JAN_1, BO, 30, 1, 1, None),
        ("a", JAN_8, BO, 60, 2, 1, 1),
        ("a", JAN_8, ANN, 30, 1, 2, 1),
        ("a", JAN_15, BO, 99, 1, 1, 1),
        ("a", JAN_15, ANN, 50, 1, 2, 2),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), INPUT_ROWS_BY_TABLE)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, worked_dir, name):
    assert_rows_equal(QUERIES[name](spark, worked_dir), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_MULTI_WEEK)
def test_multi_week_report_returns_expected_rows(spark, tmp_path, name):
    history_rows = [
        ("a", at(f"01-{day:02} 10:00"), rank, player, None, 0, adds)
        for rank, (player, adds_by_day) in enumerate(DAILY_ADDS.items(), 1)
        for day, adds in adds_by_day.items()
    ]
    input_dir = write_inputs(tmp_path, {inputs.HISTORY: history_rows})
    assert_rows_equal(QUERIES[name](spark, input_dir), EXPECTED_MULTI_WEEK[name])


def test_rows_without_a_short_name_are_quarantined(spark, worked_dir, tmp_path):
    QUERIES["highly_rostered"](spark, worked_dir, tables=str(tmp_path))
    assert collect_sorted(Quarantine(spark, f"{tmp_path}/quarantine").rows.read()) == [
        ("l", ELEVEN, 2, "Solo", 90.0, "no_second_word"),
        ("l", ELEVEN, 3, None, 90.0, "no_player"),
    ]


def test_stored_curve_shapes_are_cluster_centroids(spark, worked_dir, tmp_path):
    clustered_df = QUERIES["add_curve_clusters"](
        spark, worked_dir, tables=str(tmp_path)
    )
    shapes_df = spark.read.parquet(f"{tmp_path}/curve-shapes/batch=0")
    # Three curves reach their daily total before noon; the curve for feed "b" reaches it at noon.
    assert collect_sorted(shapes_df, "cluster", "size") == [(0, 3), (1, 1)]
    centroids_df = shapes_df.drop("size")
    assert collect_sorted(centroids_df) == collect_sorted(
        clustered_df.select(centroids_df.columns).distinct()
    )


def test_buzz_episode_spans_midnight_and_gap_of_exactly_150_minutes(spark):
    adds_by_time = {
        "01-01 22:00": 0,
        "01-01 23:00": 600,
        "01-02 01:30": 3600,
        "01-02 04:00:01": 5100,
    }
    rows = [
        ("a", at(time), rank, player, adds)
        for time, adds in adds_by_time.items()
        for rank, player in enumerate([ANN, None], 1)
    ]
    assert collect_sorted(
        spells.sessionize_buzz_episodes(rates.counter_rates(observations(spark, rows)))
    ) == [
        ("a", ANN, at("01-01 23:00"), at("01-02 01:30"), 2, 20),
        ("a", ANN, at("01-02 04:00:01"), at("01-02 04:00:01"), 1, 10),
    ]
