"""Test connected components, co-buzz groups and player entity resolution."""

import random
from datetime import date, timedelta

import pytest

from boardwatch.operators import co_buzz, graphs, identity
from boardwatch.sources import inputs
from boardwatch.sources.ledger_csv import LEDGER_SCHEMA
from tests.support import assert_rows_equal, at, create_df, collect_sorted

ALERTS_SCHEMA = "player string, feed string, date date"


def find_connected_components(adjacency):
    """Map each node to its connected component using breadth-first search."""
    components = {}
    for start in adjacency:
        component, frontier = set(), {start} - components.keys()
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        components.update(dict.fromkeys(component, component))
    return components


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(
        graphs.connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_co_buzz_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(4)
    feed_days = [
        (f"feed {n % 5}", date(2024, 1, 1) + timedelta(days=n // 5)) for n in range(400)
    ]
    alert_days = {}
    for i in range(260):
        offset = rng.randrange(390)
        days = rng.sample(
            feed_days[offset : offset + 10], rng.choice([0, 1, 1, 2, 3, 5, 9])
        )
        alert_days[f"P{i}"] = {*days, *feed_days[: rng.choice([1, 1, 1, 2])]}
    adjacency = {
        a: {
            b
            for b, other_days in alert_days.items()
            if a != b and len(days & other_days) >= max(2, len(days | other_days) / 4)
        }
        for a, days in alert_days.items()
    }
    groups = find_connected_components(adjacency)
    expected = [
        (p, min(groups[p]), len(groups[p]), len(adjacency[p])) for p in alert_days
    ]
    alerts_df = create_df(
        spark,
        ALERTS_SCHEMA,
        [(p, *feed_day) for p in alert_days for feed_day in alert_days[p]],
    )
    assert_rows_equal(co_buzz.find_co_buzz_groups(alerts_df), expected)


def test_identical_alert_sets_avoid_pairwise_explosion(spark):
    num_players = 100_000
    alerts_df = spark.range(2 * num_players).selectExpr(
        "concat('P', id div 2) AS player",
        "'main' AS feed",
        "date_from_unix_date(int(id % 2)) AS date",
    )
    groups_df = (
        co_buzz.find_co_buzz_groups(alerts_df)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert collect_sorted(groups_df) == [
        ("P0", num_players, num_players - 1, num_players)
    ]


LONG_NAMES = [
    "Juan Carlos",
    "Juan Carlos de la Cruz Santos Jr",
    "Juan Carlos del Rio y Vega Sr",
]


@pytest.fixture(scope="module")
def resolved(spark):
    name_with_note = "josé ré " + "a long note about the player " * 20
    boards = {
        "01-01": [("José Ré", "Bos - C"), ("Bo Roy", "NY - C"), ("Bo Roy", "Den - PG")],
        "01-02": [("José Ré", "Bos - C"), ("Bo Roy", "NY - C"), ("Bo Roy", "Den - SG")],
        "01-03": [
            ("JOSE  RE ", "Uta - C"),
            ("Bo Roy", "NY - C"),
            ("Bo Roy", "Uta - SG"),
        ],
        "01-04": [
            (name_with_note, "Uta - C"),
            ("Bo Roy", "NY - C"),
            ("Bo Roy", None),
            (None, "NY - C"),
        ],
        "01-05": [
            ("José Ré Jr.", "Bos - C"),
            ("Cy Fox is only ever seen with a note", "NY - C"),
        ],
        "01-06": [(name, "Den - C") for name in LONG_NAMES],
    }
    history = [
        ("main", at(f"{day} 10:00:00"), rank, *row)
        for day, rows in boards.items()
        for rank, row in enumerate(rows, 1)
    ]
    roster_shares = {
        "Jose ReBosPG, SG": 50,
        "Jose Rich": 5,
        "Ann Lee": 40,
        "Ann Long": 40,
        "Bo Roy": 40,
    }
    listings = [
        ("league", at("01-01 07:00:00"), position, player, "FA", float(share))
        for position, (player, share) in enumerate(roster_shares.items())
    ]
    ledger_entries = [
        ("league", name) for name in ("Jose R.", "Ann L.", "Zed Z.", None)
    ]
    resolved_df = identity.resolve_players(
        create_df(spark, inputs.HISTORY.schema, history),
        create_df(spark, inputs.LISTINGS.schema, listings),
        create_df(spark, LEDGER_SCHEMA, ledger_entries),
    )
    rows = resolved_df.collect()
    assert len(rows) == 20
    return {
        ("note" if row.mention == name_with_note else row.mention, row.team): row
        for row in rows
    }


def test_spelling_variants_trades_and_abbreviations_resolve_to_one_player(resolved):
    mentions = [
        ("José Ré", "Bos"),
        ("JOSE  RE ", "Uta"),
        ("note", "Uta"),
        ("Jose ReBosPG, SG", None),
        ("Jose R.", None),
    ]
    [(player_id, name)] = {
        (resolved[m].player_id, resolved[m].player_name) for m in mentions
    }
    assert name == "José Ré"
    assert resolved["José Ré Jr.", "Bos"].player_id not in (player_id, None)


def test_name_is_not_truncated_without_evidence_of_note(resolved):
    unmatched_name = "Cy Fox is only ever seen with a note"
    assert resolved[unmatched_name, "NY"].player_name == unmatched_name
    assert [resolved[name, "Den"].player_name for name in LONG_NAMES] == LONG_NAMES
    assert len({resolved[name, "Den"].player_id for name in LONG_NAMES}) == 3


def test_same_name_players_are_disambiguated_by_team_across_trades(resolved):
    untraded_id, pre_trade_id, post_trade_id = (
        resolved["Bo Roy", team].player_id for team in ("NY", "Den", "Uta")
    )
    assert (
        None not in (untraded_id, pre_trade_id)
        and untraded_id != pre_trade_id == post_trade_id
    )


@pytest.mark.parametrize(
    "mention, status, candidates",
    [("Bo Roy", "ambiguous", 2), ("Ann L.", "ambiguous", 2), ("Zed Z.", "unknown", 0)],
)
def test_ambiguous_and_unknown_mentions_stay_unresolved(
    resolved, mention, status, candidates
):
    row = resolved[mention, None]
    assert (row.player_id, row.status, row.candidates) == (None, status, candidates)
