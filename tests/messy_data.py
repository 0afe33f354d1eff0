"""Generate small input tables with many edge cases.

All names, addresses and malformed pages are synthetic. Values are drawn from short lists so that
ties, duplicates, name collisions and exact threshold values occur frequently.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2023, 12, 27)
STORED_UNTIL = datetime(2024, 1, 16, 14)
BOARDS = ["main", "quiet", "007", "é/=%", "unlisted"]
LEAGUES = ["public", "static", "", "lg/ü 1", "no-board", "stray"]
PLAYERS = [
    *(
        f"{first} {last}"
        for first in ("Ann", "Bo", "Cy")
        for last in ("Lee", "Long", "Roy")
    ),
    "José Ré",
    "José Ré",
    "JOSE RE",
    "Di  Gap",
    " Lead Space",
    'Ed "Q" Fox',
    "Flo, Jr. 😀x",
    "Gus 😀mile",
    "Solo",
    "",
    None,
]
TEAMS = ["Bos - PG,SG", "NY - C", "Mél - SF,,SF", "Den", "Uta - ", "A - B - C", None]
ROSTER_PERCENTAGES = [
    0.0,
    12.25,
    29.9,
    30.0,
    30.0,
    41.55,
    77.7,
    100.0,
    130.0,
    -5.0,
    float("nan"),
    None,
]
POLL_INTERVALS_SECONDS = [
    0.4,
    1,
    299,
    300,
    301,
    3600,
    3600,
    9000,
    9001,
    10800,
    10800,
    43200,
    43201,
    86400,
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_COLUMN_TYPES = {
    "time_fetched": _TIMESTAMP_TYPE,
    "time_stored": _TIMESTAMP_TYPE,
    "poll_minutes": pa.list_(pa.int32()),
    "pct_rost": pa.float64(),
}


def write_tables(data_dir, seed=1):
    rng = random.Random(seed)
    history = _history(rng)
    tables = {
        "feeds": _generate_feeds(),
        "trend_snapshots": _add_duplicates(rng, history),
        "listings": _add_duplicates(rng, _generate_listings(rng)),
        "trend_pages": _add_duplicates(
            rng, _generate_pages(rng, [*BOARDS, "fresh"], _render_board_html)
        ),
        "listing_pages": _add_duplicates(
            rng, _generate_pages(rng, LEAGUES, _render_listing_html, stretch=7)
        ),
        "buzz_ledger": _add_duplicates(rng, _generate_buzz_ledger(rng, history)),
        "cooldown_files": _generate_cooldown_files(),
    }
    for name, rows in tables.items():
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_timestamps(rng, start, end, intervals_seconds):
    while start < end:
        yield start
        start += timedelta(seconds=rng.choice(intervals_seconds))


def _generate_feeds():
    columns = ("feed", "kind", "trend_feed", "recipient", "sender", "poll_minutes")
    rows = [
        (
            "main",
            "trend",
            None,
            "a@example.com",
            "s@example.com",
            [0, 300, 300, 305, 1439],
        ),
        ("quiet", "trend", None, None, None, [-1, 1440, None, 720]),
        ("007", "trend", None, "b@example.com", None, None),
        ("é/=%", "trend", None, "a@example.com", "s@example.com", []),
        ("public", "league", "main", "a@example.com", "s@example.com", [420, 1020]),
        ("static", "league", "main", "b@example.com", "s@example.com", [0, 720]),
        ("", "league", "007", "b@example.com", "s@example.com", [420]),
        ("lg/ü 1", "league", "gone", None, "s@example.com", [420]),
        ("no-board", "league", None, "c@example.com", "s@example.com", [420]),
        ("never-polled", "league", "main", "c@example.com", None, [420]),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _history(rng):
    rows = []
    for feed in BOARDS:
        increments = (
            [0, 0, 1]
            if feed == "quiet"
            else [-7, 0, 0, 23, 50, 50, 600, 600, 1800, 9000]
        )
        end = STORED_UNTIL - timedelta(days=4 * (feed == "unlisted"))
        counters, teams, board, day = {}, {}, [], None
        for time in _generate_timestamps(rng, START, end, POLL_INTERVALS_SECONDS):
            if time.date() != day:
                counters, day = {}, time.date()
            if not board or rng.random() < 0.75:
                board = []
                for player in rng.choices(PLAYERS, k=rng.choice([1, 14, 18, 22])):
                    counters[player] = adds = counters.get(player, 0) + rng.choice(
                        increments
                    )
                    if player not in teams or rng.random() < 0.1:
                        teams[player] = rng.choice(TEAMS)
                    drops = rng.choice([0, 5, None])
                    total = rng.choice([0, adds + 5, None])
                    reported_adds = rng.choice([adds] * 9 + [None])
                    board.append([player, teams[player], drops, reported_adds, total])
            elif rng.random() < 0.5:
                board[0][2] = rng.choice([1, 2, None])
            first_rank = rng.choice([1] * 9 + [2])
            delays = rng.choice([[0]] * 6 + [[3600], [3601], [200_000], [0, 90_000]])
            for rank, values in enumerate(board, first_rank):
                rows.append(
                    {
                        "feed": feed,
                        "time_fetched": time,
                        "buzz_index": rank,
                        **dict(
                            zip(
                                ("player", "team_position", "drops", "adds", "total"),
                                values,
                            )
                        ),
                        "time_stored": time + timedelta(seconds=rng.choice(delays)),
                    }
                )
    return rows


def _generate_listings(rng):
    rows = []
    for feed in LEAGUES:
        listing = [("Ann Lee", 30.0), ("Bo Roy", 50.0)]
        intervals_seconds = (
            [43200]
            if feed == "static"
            else [0.000001, 3600, 43200, 43200, 86400, 86399.999999]
        )
        for time in _generate_timestamps(rng, START, STORED_UNTIL, intervals_seconds):
            if feed != "static" and rng.random() < 0.5:
                players = rng.choices(PLAYERS, k=rng.choice([1, 2, 12]))
                listing = [
                    (player, rng.choice(ROSTER_PERCENTAGES)) for player in players
                ]
            for position, (player, roster_pct) in enumerate(listing):
                rows.append(
                    {
                        "feed": feed,
                        "time_fetched": time,
                        "row_pos": position,
                        "player": player,
                        "agent_type": rng.choice(["FA", "WA", None]),
                        "pct_rost": roster_pct,
                    }
                )
    return rows


def _generate_buzz_ledger(rng, history):
    past_entries = [
        (row["feed"], row["player"], row["time_fetched"])
        for row in rng.sample(history, 400)
    ]
    future_entries = [
        (
            rng.choice(BOARDS),
            rng.choice(PLAYERS),
            STORED_UNTIL + timedelta(hours=rng.randrange(72)),
        )
        for _ in range(25)
    ]
    return [
        dict(zip(("feed", "player", "time_fetched"), row))
        for row in past_entries + future_entries
    ]


def _generate_cooldown_files():
    csv_by_feed = {
        "public": "﻿name,%rost,time_fetched\r\n"
        "Ann L.,41.5,2024-01-01 07:00:09.25\r\n"
        "Ann L.,41.5,2024-01-16 07:00:09\r\n\r\n"
        '"Ed "".",30,2024-01-15 07:00:00.000001\r\n'
        '"Flo, J.","31.0","2024-01-20 07:00:00"\r\n'
        " L.,33.3,2024-01-15 07:00:00",
        "static": "anything\nAnn L.,30.0,2024-01-09 12:00:00\nBo R.,50.0,2024-01-09 12:00:01\n",
        "": "name,%rost,time_fetched\n",
        "no-board": "name,%rost,time_fetched\n"
        "Bo L.,--,2024-01-15 07:00:00\n"
        ",31.0,2024-01-15 07:00:00\n"
        "Cy L.,31.0,2024-02-30 07:00:00\n"
        "Cy L.,31.,2024-01-15 24:00:00\n"
        "Cy R.,31.0,2024-01-15 07:00:00,edited\n"
        "Cy R., 31.0,2024-01-15 07:00:00.1234567\n"
        "Cy R.\n \n",
        "retired": 'name,%rost,time_fetched\n"Zoë ,.",55.5,2023-12-01 07:00:00.5\n' * 2,
        "lg/ü 1": "",
    }
    return [{"feed": feed, "csv_text": text} for feed, text in csv_by_feed.items()]


def _generate_pages(rng, feeds, render, stretch=1):
    pages = []
    intervals_seconds = [
        0,
        0.3,
        0.5,
        *(interval * stretch for interval in POLL_INTERVALS_SECONDS),
    ]
    for feed in feeds:
        html = None
        start = STORED_UNTIL - timedelta(hours=20, milliseconds=500)
        for time in _generate_timestamps(
            rng, start, start + timedelta(days=4 * stretch), intervals_seconds
        ):
            if html is None or rng.random() < 0.7 / stretch**0.5:
                html = render(rng, time)
            truncated_html = html[: len(html) // 2]
            bad_header_html = html.replace("Player<", "Who<")
            malformed_pages = [
                None,
                "",
                "<h1>Sign in</h1>",
                truncated_html,
                bad_header_html,
            ]
            fetched_html = rng.choice(malformed_pages) if rng.random() < 0.12 else html
            pages.append({"feed": feed, "time_fetched": time, "html": fetched_html})
    rng.shuffle(pages)
    return [{"page_id": page_id, **page} for page_id, page in enumerate(pages)]


def _render_table(rng, attributes, header_rows, body_rows):
    end_cell, end_row = rng.choice([("</td>", "</tr>"), ("", "")])
    head = "".join(
        "<tr>" + "".join(f"<TH>{text}</TH>" for text in row) for row in header_rows
    )
    body = "".join(
        "<tr>" + "".join(f"<td>{text}{end_cell}" for text in row) + end_row
        for row in body_rows
    )
    template = rng.choice(
        ["<thead>{}</thead><tbody>{}", "{}<tr style='display : none'><td>0{}"]
    )
    return f"<table{attributes}>{template.format(head, body)}</table>"


def _render_board_html(rng, time):
    headers = ["Player", "Adds  Drops", "Drops", "ADDS", "Trades", "Total &#xE004;"]
    column_order = rng.choice([range(6)] * 3 + [[0, 3, 5], [5, 3, 0, 2, 3]])
    body = []
    for player in rng.choices(PLAYERS[-8:], k=rng.choice([0, 3, 6, 6, 12, 12, 12, 12])):
        note = rng.choice(["", "<i>Player Note</i>&nbsp;", "No new player Notes\n "])
        team = rng.choice(["Bos - PG,SG 7:30 pm", "M&eacute;l - C", ""])
        adds = time.hour * 1000 + time.minute * 20 + rng.choice([0, 50, 900])
        cells = [
            "" if player is None else f"{note}<a>{player}</a> {team}",
            '<div class="bar"></div>',
            rng.choice(["--", "-3", "7"]),
            rng.choice([f"{adds:,}"] * 9 + ["1.5"]),
            "<b style='display:none'>9</b>1",
            rng.choice(["", "0", "2,000"]),
        ]
        body.append([cells[i] for i in column_order][: rng.choice([2] + [6] * 9)])
    board = _render_table(
        rng, " class='x Tst-table Table'", [[headers[i] for i in column_order]], body
    )
    return f"<!-- <table class='Tst-table Table'></table> --><table><td>menu</table>{board}"


def _render_listing_html(rng, time):
    players = rng.choices(PLAYERS, k=rng.choice([0, 1, 3, 6]))
    details = ["FA", "<button>Add</button>", "NY", "7:30", "extra"]
    player_rows = [[player or "", *details] for player in players]
    num_roster_rows = len(players) + rng.choice([-1, 0, 0, 1])
    roster_rows = [
        [rng.choice(["29.9", "30", "30.0", "64.2", "--", "+40"])]
        for _ in range(num_roster_rows)
    ]
    player_table = _render_table(
        rng,
        "",
        [["Players"], ["Player", "type", "action", "opp", "STATUS"]],
        player_rows,
    )
    headers = rng.choice([["%ROST"], ["%Rost", "", "+/-"]])
    return player_table + _render_table(rng, "", [["Research"], headers], roster_rows)
