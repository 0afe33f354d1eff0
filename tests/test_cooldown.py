"""Test the free-agent cooldown with handwritten cases and a sequential reference implementation."""

import random
from datetime import timedelta

import pytest

from boardwatch.operators import cooldown, free_agents
from boardwatch.rules import FreeAgentRule
from boardwatch.sources import inputs
from boardwatch.sources.ledger_csv import LEDGER_SCHEMA
from tests.support import assert_rows_equal, at, create_df, sort_rows, collect_sorted

WEEK = timedelta(days=7)

# Polls for one league: (timestamp, candidate initials, expected alert reason).
POLLS = [
    ("01-01 07:00:00", "", "first"),
    ("01-01 17:00:00", "A", "new"),
    ("01-02 07:00:00", "A", None),
    ("01-02 17:00:00", "AB", "new"),
    ("01-03 07:00:00", "BC", "new"),
    ("01-03 17:00:00", "AB", "new"),
    ("01-10 16:59:59.999999", "AB", None),
    ("01-10 17:00:00", "BA", "expired"),
    ("01-20 07:00:00", "", None),
]


def create_polls_df(spark, polls):
    rows = [
        (
            "f",
            at(time),
            position,
            f"{initial} Lee",
            "FA",
            29.9 if initial == "Z" else 30.0,
        )
        for time, initials, *_ in polls
        for position, initial in enumerate(initials + "Z")
    ]
    return free_agents.collect_candidates_per_poll(
        create_df(spark, inputs.LISTINGS.schema, rows)
    )


def test_alert_includes_all_candidates_and_replaces_previous_names(spark):
    alerts_df = free_agents.cooldown_alerts(create_polls_df(spark, POLLS))
    expected = [
        (at(t), reason, [f"{initial} L." for initial in initials])
        for t, initials, reason in POLLS
        if reason
    ]
    assert_rows_equal(alerts_df.select("time_fetched", "reason", "names"), expected)
    expected_ledger = [
        ("f", name, 30.0, at("01-10 17:00:00")) for name in ("A L.", "B L.")
    ]
    assert_rows_equal(free_agents.build_last_alert_ledger(alerts_df), expected_ledger)


@pytest.mark.parametrize(
    "entries, letters, reasons",
    [
        ([], "", ["first"]),
        ([(None, None)], "", []),
        ([(None, None)], "A", ["new"]),
        ([("A L.", "01-09 00:00:00"), ("B L.", "01-01 00:00:00")], "A", []),
        ([("A L.", "01-09 00:00:00"), ("A L.", "01-03 00:00:00")], "A", ["expired"]),
        ([("A L.", "01-01 00:00:00")], "AB", ["new"]),
    ],
)
def test_initial_ledger_determines_first_alert(spark, entries, letters, reasons):
    ledger_df = create_df(
        spark, LEDGER_SCHEMA, [("f", name, 30.0, t and at(t)) for name, t in entries]
    )
    alerts_df = free_agents.cooldown_alerts(
        create_polls_df(spark, [("01-10 00:00:00", letters)]), ledger_df
    )
    assert [reason for reason, in collect_sorted(alerts_df, "reason")] == reasons


def test_threshold_and_cooldown_are_configurable(spark):
    rule = FreeAgentRule(min_share=50, cooldown=timedelta(hours=1))
    rows = [
        ("f", at(f"01-01 1{hour}:00:00"), 0, "A Lee", "FA", 49.0 + hour)
        for hour in range(3)
    ]
    polls_df = free_agents.collect_candidates_per_poll(
        create_df(spark, inputs.LISTINGS.schema, rows), rule
    )
    alerts = collect_sorted(
        free_agents.cooldown_alerts(polls_df, rule=rule), "time_fetched", "reason"
    )
    assert [reason for _, reason in alerts] == ["first", "new", "expired"]
    with pytest.raises(ValueError):
        FreeAgentRule(cooldown=timedelta(0))


def generate_random_polls(rng, feed):
    intervals_hours = rng.choice([[1, 12], [12], [5, 24, 168], [12, 12, 12, 400]])
    churn_rate = rng.choice([0, 0.02, 0.5])
    time = at("01-01 00:00:00")
    names = ["A"]
    for _ in range(rng.choice([1, 4, 150])):
        time += timedelta(hours=rng.choice(intervals_hours))
        if rng.random() < churn_rate:
            names = rng.sample("ABC", rng.randrange(4))
        yield feed, time, names, rng.choice([None, None, "first"])


def simulate_cooldown(polls):
    last_alert_by_feed = {}
    for feed, time, names, reason in polls:
        if feed in last_alert_by_feed:
            alerted_names, alerted_at = last_alert_by_feed[feed]
            expired = names and time - alerted_at >= WEEK
            reason = (
                "new"
                if set(names) - set(alerted_names)
                else "expired" if expired else None
            )
        if reason:
            last_alert_by_feed[feed] = (names, time)
            yield feed, time, names, reason


@pytest.mark.parametrize("max_polls_per_task", [1000, 3])
def test_partitioning_long_series_by_period_preserves_alerts(spark, max_polls_per_task):
    rng = random.Random(5)
    polls = [
        poll
        for league_id in range(80)
        for poll in generate_random_polls(rng, f"league {league_id}")
    ]
    schema = (
        "feed string, time_fetched timestamp_ntz, names array<string>, reason string"
    )
    shuffled_df = create_df(spark, schema, rng.sample(polls, len(polls)))
    alerts_df = cooldown.select_alerting_polls(
        shuffled_df, ["feed"], WEEK, max_polls_per_task
    )
    assert collect_sorted(alerts_df) == sort_rows(simulate_cooldown(polls))
