"""Tests for rates, leaderboards, change detection and alerts against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from boardwatch.operators import buzz, leaderboards, rates, snapshots
from boardwatch.rules import BuzzRule
from boardwatch.sources import inputs
from tests.support import at, create_df, observations, collect_sorted

# One player's inputs (time, rank, adds), then the expected delta, percentage, seconds, minutes and rate.
SERIES = [
    ("01-01 10:00:00", 1, 137, None, None, None, None, None),
    ("01-01 10:05:01", 2, 160, 23, "14.38", 301, "5.02", "4.58"),
    ("01-01 10:10:02", 1, 1160, 1000, "86.21", 301, "5.02", "199.20"),
    ("01-01 10:15:02", 10, 1210, 50, "4.13", 300, "5.00", "10.00"),
    ("01-01 10:20:02", 11, 1710, 500, "29.24", 300, "5.00", "100.00"),
    ("01-02 05:00:02", 3, 0, -1710, None, 67200, "1120.00", "-1.53"),
    ("01-02 05:05:02", 3, 50, 50, "100.00", 300, "5.00", "10.00"),
]
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture(scope="module")
def history(spark):
    rows = [("f", at(time), rank, "Ann", adds) for time, rank, adds, *_ in SERIES]
    return observations(spark, rows[::-1] + rows[:3])


def create_history_df(spark, *polls):
    """Build a single-feed history DataFrame from (time, [(player, adds), ...]) tuples."""
    return observations(
        spark,
        [
            ("f", at(time), rank, *row)
            for time, rows in polls
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_rates_use_rounded_minutes_and_cross_midnight(history):
    columns = (
        "adds_since_last_fetch",
        "pct_change_from_prev",
        "seconds_since_last_fetch",
        "minutes_since_last_fetch",
        "adds_per_minute",
    )
    expected = [
        (at(row[0]), *(value and Decimal(value) for value in row[3:])) for row in SERIES
    ]
    assert (
        collect_sorted(rates.counter_rates(history), "time_fetched", *columns)
        == expected
    )


def test_duplicate_player_name_in_same_snapshot_has_null_rate(spark):
    rates_df = rates.counter_rates(
        create_history_df(spark, ("01-01 10:00:00", [("Ann", 9), ("Ann", 5)]))
    )
    columns = ("buzz_index", "minutes_since_last_fetch", "adds_per_minute")
    assert collect_sorted(rates_df, *columns) == [(1, None, None), (2, 0, None)]


@pytest.mark.parametrize(
    "as_of, rule, expected",
    [
        ("01-01 23:59:59", BuzzRule(), [(10, 1210, Decimal("199.20"))]),
        ("01-01 10:10:02", BuzzRule(), [(1, 1160, Decimal("199.20"))]),
        ("01-01 10:10:01", BuzzRule(), []),
        (
            "01-01 23:59:59",
            BuzzRule(max_rank=11, min_rate=25),
            [(11, 1710, Decimal("199.20"))],
        ),
        ("01-02 23:59:59", BuzzRule(), [(3, 50, 10)]),
    ],
)
def test_buzz_today_takes_independent_maxima_over_buzzing_rows(
    history, as_of, rule, expected
):
    assert (
        collect_sorted(buzz.buzz_today(history, at(as_of), rule), *buzz.PEAK_COLUMNS)
        == expected
    )


def test_returning_player_rate_uses_previous_observation_regardless_of_age(spark):
    history_df = create_history_df(
        spark,
        ("01-01 10:00:00", [("Ann", 99_000), (None, 99_000), ("Bo", 0)]),
        ("01-02 10:00:00", [("Ann", 0), (None, 7_200)]),
        ("01-06 10:00:00", [("Bo", 100_800)]),
        (
            "01-07 10:00:00",
            [("Ann", 144_000), (None, 144_000), ("Bo", 144_000), ("Cy", 144_000)],
        ),
    )
    buzz_df = buzz.buzz_today(history_df, at("01-07 12:00:00"))
    assert collect_sorted(buzz_df, "player", "max_daily_apm") == [
        (None, 19),
        ("Ann", 20),
        ("Bo", 30),
    ]


def test_alerts_fire_on_first_buzzing_poll_of_each_day(history):
    alerts_df = buzz.buzz_alerts(rates.counter_rates(history))
    assert collect_sorted(alerts_df, "time_fetched") == [
        (at("01-01 10:10:02"),),
        (at("01-02 05:05:02"),),
    ]


def test_peak_rate_joins_across_days_unless_restricted_to_same_day(history):
    rates_df = rates.counter_rates(history)
    same_day_peaks = {
        (FIRST_DAY, at("01-01 10:10:02")),
        (SECOND_DAY, at("01-02 05:05:02")),
    }
    for leaderboard_fn, expected in (
        (
            leaderboards.top_daily_rate,
            {*same_day_peaks, (SECOND_DAY, at("01-01 10:15:02"))},
        ),
        (leaderboards.top_daily_rate_same_day, same_day_peaks),
    ):
        assert (
            set(collect_sorted(leaderboard_fn(rates_df), "date", "time_fetched"))
            == expected
        )


def test_peak_times_are_deduplicated_for_idle_player(spark):
    times = [f"01-0{day} {hour}:00" for day in (1, 2, 3) for hour in (10, 11)]
    idle_rates_df = rates.counter_rates(
        create_history_df(spark, *((time, [("Ann", 5)]) for time in times))
    )
    peaks = collect_sorted(
        leaderboards.peak_times(idle_rates_df), "time_fetched", "peak_days"
    )
    assert peaks == [(at(time), 3) for time in times[1:]]


def test_collated_buzz_ignores_future_spellings_and_matches_any_ledger_spelling(spark):
    history_df = create_history_df(
        spark,
        ("01-01 23:55", [("Jose", 0), ("zoe", 0)]),
        ("01-02 00:00", [("josé", 100), ("ZOE", 100)]),
        ("01-02 00:05", [("jose", 300), ("Zoë", 100)]),
        ("01-02 13:00", [("JOSE", 90_000)]),
    )
    as_of = at("01-02 12:00")
    rule = BuzzRule(collated=True)
    buzz_df = buzz.buzz_today(history_df, as_of, rule)
    assert collect_sorted(buzz_df, "player", "max_daily_apm") == [
        ("ZOE", 20),
        ("jose", 40),
    ]
    assert buzz.buzz_today(history_df, as_of).isEmpty()
    assert collect_sorted(buzz.due_alerts(history_df, rule), "player") == [
        ("ZOE",),
        ("josé",),
    ]
    ledger_df = create_df(
        spark, inputs.BUZZ_LEDGER.schema, [("f", "José", at("01-02 00:00:05"))]
    )
    assert collect_sorted(
        buzz.get_pending_alerts(buzz_df, ledger_df, as_of, rule), "player"
    ) == [("ZOE",)]
    assert buzz.get_pending_alerts(buzz_df, ledger_df, as_of).count() == 2


def test_leaderboard_includes_ties_at_rank_cutoff(spark):
    peak_adds = [*range(20, 11, -1), 11, 11, 10, None]
    history_df = create_history_df(
        spark, ("01-01 10:00:00", [(f"P{n}", adds) for n, adds in enumerate(peak_adds)])
    )
    ranks = [
        rank
        for rank, in collect_sorted(
            leaderboards.top_daily_adds(history_df), "daily_rank"
        )
    ]
    assert sorted(ranks) == [*range(1, 11), 10]


def test_name_variants_are_grouped_only_when_collated(spark):
    history_df = create_history_df(
        spark, ("01-01 10:00:00", [("jose", 5), ("José", 3), ("jose ", 4)])
    )
    assert leaderboards.top_daily_adds(history_df).count() == 3
    collated_df = leaderboards.top_daily_adds_collated(history_df)
    assert collect_sorted(collated_df, "daily_rank", "player", "max_adds") == [
        (1, "José", 5),
        (2, "jose ", 4),
    ]


@pytest.mark.parametrize(
    "compare, kept", [(["adds"], [1, 3, 4, 5]), (["adds", "player"], [1, 2, 3, 4, 5])]
)
def test_change_detection_uses_only_compared_columns(spark, compare, kept):
    history_df = create_history_df(
        spark,
        ("01-01 10:00:00", [("A", 5), ("B", 3)]),
        ("01-02 10:00:00", [("C", 5), ("D", 3)]),
        ("01-03 10:00:00", [("A", 3), ("B", 5)]),
        ("01-04 10:00:00", [("A", 5), ("B", 3)]),
        ("01-05 10:00:00", [("A", 5), ("B", 3), ("C", None)]),
        ("01-06 10:00:00", [("A", 5), ("B", 3), ("C", None)]),
    )
    times = collect_sorted(
        snapshots.changed_snapshots(history_df, compare), "time_fetched"
    )
    assert {time.day for time, in times} == set(kept)


@pytest.mark.parametrize(
    "sends, expected",
    [
        ([], [None, "A", "B"]),
        (
            [("f", "B", "01-01 09:00:00"), ("g", None, "01-02 09:00:00")],
            [None, "A", "B"],
        ),
        ([("f", "A", "01-02 12:00:00"), ("f", "B", "01-02 12:00:01")], ["B"]),
        ([("f", None, "01-02 00:00:00")], []),
    ],
)
def test_daily_ledger_suppresses_alerts_with_sql_not_in_semantics(
    spark, sends, expected
):
    players = ["B", None, "A"]
    history_df = create_history_df(
        spark,
        ("01-02 10:00:00", [(player, 0) for player in players]),
        ("01-02 10:05:00", [(player, 500) for player in players]),
    )
    ledger_df = create_df(
        spark, inputs.BUZZ_LEDGER.schema, [(*key, at(time)) for *key, time in sends]
    )
    as_of = at("01-02 12:00:00")
    pending_df = buzz.get_pending_alerts(
        buzz.buzz_today(history_df, as_of), ledger_df, as_of
    )
    assert collect_sorted(pending_df, "row_index", "player") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "first, second, expected",
    [(None, "A", [None]), ("A", None, ["A"]), ("A", "B", ["A", "B"])],
)
def test_null_player_alerts_only_if_first_and_suppresses_rest_of_day(
    spark, first, second, expected
):
    history_df = create_history_df(
        spark,
        ("01-02 10:00:00", [(first, 0), (second, 0)]),
        ("01-02 10:05:00", [(first, 500), (second, 0)]),
        ("01-02 10:10:00", [(first, 999), (second, 500)]),
    )
    ledger_df = create_df(spark, inputs.BUZZ_LEDGER.schema, [])
    alerts_df = buzz.compute_alerts_for_polls(
        history_df.select("feed", "time_fetched"), history_df, ledger_df
    )
    assert [player for player, in collect_sorted(alerts_df, "player")] == expected
