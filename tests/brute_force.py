"""Brute-force reference implementations of the page jobs, run poll by poll without Spark."""

import re
import unicodedata
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

WEEK = timedelta(days=7)
IMPLICITLY_CLOSED_TAGS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "tbody": ("thead", "tbody"),
}


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []
        self.closed = False

    def shown(self):
        style = (self.attributes.get("style") or "").replace(" ", "")
        return self.tag not in ("script", "style") and "display:none" not in style

    def text(self):
        parts = (c if isinstance(c, str) else c.text() for c in self.children)
        return "".join(parts) if self.shown() else ""

    def find(self, *tags):
        """Yield the outermost visible descendants matching ``tags``, skipping nested tables."""
        for child in self.children:
            if isinstance(child, Element) and child.shown():
                if child.tag in tags:
                    yield child
                elif child.tag != "table":
                    yield from child.find(*tags)


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)

    def end(self, tags):
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag in tags:
                self.open[depth].closed = True
                del self.open[depth:]
                return
            if self.open[depth].tag == "table":
                return

    def handle_starttag(self, tag, attributes):
        self.end(IMPLICITLY_CLOSED_TAGS.get(tag, ()))
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.handle_starttag("tr", ())
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in ("br", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end((tag,))

    def handle_data(self, data):
        self.open[-1].children.append(data)


def tables(html):
    """Return (CSS class, header rows, body rows) for each table in a page."""
    parsed_tables = []
    for table in HtmlTreeParser(html or "").open[0].find("table"):
        rows = [row for row in table.find("tr") if list(row.find("td", "th"))]
        grid = {}
        for y, row in enumerate(rows):
            x = 0
            for cell in row.find("td", "th"):
                for _ in range(int(cell.attributes.get("colspan", 1))):
                    while (y, x) in grid:
                        x += 1
                    for row_offset in range(int(cell.attributes.get("rowspan", 1))):
                        grid[y + row_offset, x] = " ".join(cell.text().split()) or None
        texts = [
            [grid[key] for key in sorted(grid) if key[0] == y] for y in range(len(rows))
        ]
        header_count = sum(
            row in rows for thead in table.find("thead") for row in thead.find("tr")
        )
        if not header_count:
            header_count = next(
                (y for y, row in enumerate(rows) if list(row.find("td"))), len(rows)
            )
        if table.closed:
            parsed_tables.append(
                (
                    table.attributes.get("class"),
                    texts[:header_count],
                    texts[header_count:],
                )
            )
    return parsed_tables


def distinct(pages):
    by_id = {page["page_id"]: page for page in pages}
    return sorted(
        by_id.values(), key=lambda page: (page["time_fetched"], page["page_id"])
    )


def get_or_none(values, position):
    return values[position] if position is not None and position < len(values) else None


def get_headers(table):
    return table[1][-1] if table[1] else []


def normalize_headers(table):
    return [
        re.sub("[-]", "", text or "").strip().lower() for text in get_headers(table)
    ]


def selected(kind, page_tables):
    if kind == "listing":
        return list(range(min(2, len(page_tables))))
    return [
        n
        for n, table in enumerate(page_tables)
        if "Tst-table Table" in (table[0] or "")
    ][:1]


def poll_time(page):
    return (page["time_fetched"] + timedelta(milliseconds=500)).replace(microsecond=0)


def board(page):
    """Parse a trend page into row dicts, or return its rejection reason."""
    page_tables = tables(page["html"])
    if not page["html"]:
        return "no_html"
    if not selected("trend", page_tables):
        return "no_table"
    table = page_tables[selected("trend", page_tables)[0]]
    headers = normalize_headers(table)
    if not {"player", "adds", "total"} <= set(headers):
        return "missing_column"
    rows = []
    for rank, cells in enumerate(table[2], 1):
        cell = get_or_none(cells, headers.index("player"))
        team_match = re.search(r"\w{2,3}\s-\s[A-Z,]+", cell or "")
        player = cell and re.sub(
            r"\s\w{2,3}\s-.+", "", re.sub(r".+Notes?\s+", "", cell)
        )
        row = {
            **page,
            "time_fetched": poll_time(page),
            "buzz_index": rank,
            "player_cell": cell,
        }
        row.update(player=player, team_position=team_match and team_match[0])
        row.update(time_captured=page["time_fetched"])
        for name in ("drops", "adds", "total"):
            digits = (
                name in headers and get_or_none(cells, headers.index(name)) or ""
            ).replace(",", "")
            row[name] = int(digits) if re.fullmatch("-?[0-9]{1,15}", digits) else None
        rows.append(row)
    total = sum(row["total"] or 0 for row in rows)
    for row in rows:
        can_compute_pct = total and row["adds"] is not None
        row["pct_of_total_adds"] = (
            round(row["adds"] / total * 1000) / 10 if can_compute_pct else None
        )
    return rows or "no_rows"


def parse_listing_page(page):
    """Return a listing page's lowercase headers and its rows, padded or truncated to match."""
    listing_tables = tables(page["html"])[:2]
    headers = [
        text and text.lower() for table in listing_tables for text in get_headers(table)
    ]
    row_count = (
        max(len(table[2]) for table in listing_tables)
        if len(listing_tables) == 2
        else 0
    )
    return headers, [
        [
            get_or_none(get_or_none(table[2], y) or [], x)
            for table in listing_tables
            for x in range(len(get_headers(table)))
        ]
        for y in range(row_count)
    ]


def share(text):
    return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "") else None


def candidates(page):
    """Return (row_pos, name, pct_rost) for players at least 30% rostered, or a rejection reason."""
    if not page["html"]:
        return "no_html"
    if len(tables(page["html"])) < 2:
        return "no_table"
    headers, rows = parse_listing_page(page)
    if "player" not in headers or "%rost" not in headers:
        return "missing_column"
    candidate_rows = []
    for position, cells in enumerate(rows):
        words = (cells[headers.index("player")] or "").split(" ")
        pct_rost = share(cells[headers.index("%rost")])
        if len(words) > 1 and pct_rost is not None and pct_rost >= 30:
            candidate_rows.append((position, f"{words[0]} {words[1][0]}.", pct_rost))
    return candidate_rows


def divide_and_round(dividend, divisor):
    return (Decimal(dividend) / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_buzz_maxima(rows, day, spellings=None):
    """Return each player's max buzz index, adds and add rate in a feed's buzzing rows on ``day``."""
    latest_by_player, maxima = {}, {}
    for row in rows:
        previous, latest_by_player[row["player"]] = (
            latest_by_player.get(row["player"]),
            row,
        )
        if (
            not previous
            or None in (row["adds"], previous["adds"])
            or row["time_fetched"].date() != day
        ):
            continue
        elapsed = row["time_fetched"] - previous["time_fetched"]
        minutes = divide_and_round(int(elapsed.total_seconds()), 60)
        rate = (
            divide_and_round(row["adds"] - previous["adds"], minutes) if minutes else 0
        )
        if row["buzz_index"] <= 10 and rate >= 10:
            metrics = (row["buzz_index"], row["adds"], rate)
            maxima[row["player"]] = tuple(
                map(max, metrics, maxima.get(row["player"], metrics))
            )
            if spellings is not None:
                spellings[row["player"]].add(row["as"])
    return maxima


def simulate_trend_job(pages, history=(), ledger=()):
    """Process ``pages`` sequentially and return the new history and ledger rows."""
    stored = defaultdict(list)
    by_key = {
        (row["time_fetched"], row["buzz_index"], row["feed"]): row for row in history
    }
    for _, row in sorted(by_key.items()):
        stored[row["feed"]].append(row)
    watermarks = {feed: rows[-1]["time_fetched"] for feed, rows in stored.items()}
    sent_alerts = [(row["feed"], row["time_fetched"], row["player"]) for row in ledger]
    appended_rows, alerts = [], []
    for page in distinct(pages):
        feed, poll_ts, rows = page["feed"], poll_time(page), board(page)
        if isinstance(rows, str) or (
            feed in watermarks and poll_ts <= watermarks[feed]
        ):
            continue
        watermarks[feed] = poll_ts
        latest_snapshot = [
            r
            for r in stored[feed]
            if r["time_fetched"] == stored[feed][-1]["time_fetched"]
        ]
        if [row["adds"] for row in rows] != [row["adds"] for row in latest_snapshot]:
            stored[feed] += rows
            appended_rows += rows
        midnight = poll_ts.replace(hour=0, minute=0, second=0)
        alerted = {
            player
            for alert_feed, ts, player in sent_alerts
            if alert_feed == feed and midnight <= ts <= poll_ts
        }
        new_alerts = [
            (player, *metrics)
            for player, metrics in get_buzz_maxima(stored[feed], poll_ts.date()).items()
            if not alerted
            or not (None in alerted or player is None or player in alerted)
        ]
        new_alerts.sort(key=lambda row: (-row[2], -row[3], row[0] is not None, row[0]))
        alerts += [(feed, poll_ts, index, *row) for index, row in enumerate(new_alerts)]
        sent_alerts += [(feed, poll_ts, row[0]) for row in new_alerts]
    return appended_rows, alerts


def folded(name):
    decomposed = unicodedata.normalize("NFD", name or "")
    return (
        name
        and "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").lower()
    )


def simulate_collated_trend_job(history, pages, ledger):
    """Replay the stored snapshots, then ``pages``, as sequential polls and return the alerts."""
    polls = defaultdict(dict)
    for row in sorted(
        history, key=lambda row: (row["time_fetched"], row["buzz_index"])
    ):
        polls[row["feed"]].setdefault(row["time_fetched"], {})[row["buzz_index"]] = row
    for page in distinct(pages):
        poll_ts, rows, feed_polls = poll_time(page), board(page), polls[page["feed"]]
        if not isinstance(rows, str) and all(ts < poll_ts for ts in feed_polls):
            feed_polls[poll_ts] = dict(enumerate(rows))
    alerted_by_feed_day, alerts = defaultdict(set), []
    for row in ledger:
        alerted_by_feed_day[row["feed"], row["time_fetched"].date()].add(
            folded(row["player"])
        )
    for feed, snapshots in polls.items():
        stored, previous_adds = [], None
        for poll_ts, snapshot in snapshots.items():
            if (adds := [row["adds"] for row in snapshot.values()]) != previous_adds:
                for row in snapshot.values():
                    stored.append(
                        row | {"player": folded(row["player"]), "as": row["player"]}
                    )
            previous_adds, alerted, spellings = (
                adds,
                alerted_by_feed_day[feed, poll_ts.date()],
                defaultdict(set),
            )
            new_alerts = [
                (min(spellings[player]), *metrics)
                for player, metrics in get_buzz_maxima(
                    stored, poll_ts.date(), spellings
                ).items()
                if not alerted
                or not (None in alerted or player is None or player in alerted)
            ]
            new_alerts.sort(
                key=lambda row: (-row[2], -row[3], row[0] is not None, row[0])
            )
            alerts += [
                (feed, poll_ts, index, *row) for index, row in enumerate(new_alerts)
            ]
            alerted.update(folded(row[0]) for row in new_alerts)
    return alerts


def backfill_late_snapshots(pages, history):
    """Return the history rows added by merging late-arriving pages into the stored snapshots."""
    stored = defaultdict(lambda: defaultdict(dict))
    for row in history:
        stored[row["feed"]][row["time_fetched"]][row["buzz_index"]] = row["adds"]
    backfilled_rows = []
    for page in distinct(pages):
        snapshots, poll_ts, rows = stored[page["feed"]], poll_time(page), board(page)
        if (
            isinstance(rows, str)
            or poll_ts in snapshots
            or poll_ts >= max(snapshots, default=poll_ts)
        ):
            continue
        previous = snapshots.get(
            max((ts for ts in snapshots if ts < poll_ts), default=None), {}
        )
        if [row["adds"] for row in rows] != [
            previous[rank] for rank in sorted(previous)
        ]:
            snapshots[poll_ts] = {row["buzz_index"]: row["adds"] for row in rows}
            backfilled_rows += rows
    return backfilled_rows


def simulate_free_agent_job(pages, ledgers):
    """Return the alerts from polling ``pages`` in order, given per-feed ledgers of (name, time)."""
    ledgers, seen_polls, alerts = dict(ledgers), set(), []
    for page in distinct(pages):
        feed, poll_ts, candidate_rows = (
            page["feed"],
            page["time_fetched"],
            candidates(page),
        )
        if isinstance(candidate_rows, str) or (feed, poll_ts) in seen_polls:
            continue
        seen_polls.add((feed, poll_ts))
        names = [name for _, name, _ in candidate_rows]
        if feed not in ledgers:
            reason = "first"
        elif set(names) - {name for name, _ in ledgers[feed]}:
            reason = "new"
        elif any(name in names and poll_ts - ts >= WEEK for name, ts in ledgers[feed]):
            reason = "expired"
        else:
            continue
        ledgers[feed] = [(name, poll_ts) for name in names]
        alerts.append((feed, poll_ts, page["page_id"], reason, names))
    return alerts
