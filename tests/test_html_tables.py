"""Test HTML table parsing edge cases. All pages, including malformed ones, are synthetic."""

import random

import pytest

from boardwatch.operators import listing_pages, trend_pages
from boardwatch.sources import inputs
from boardwatch.sources.html_tables import with_tables
from tests.support import assert_rows_equal, at, create_df, collect_sorted

HIDDEN_STYLE = 'style="color:red;DISPLAY :  none"'

# Each case is (table inner HTML, expected header rows, expected body rows).
TABLE_CASES = {
    "omitted end tags": ("<TR><TH>a<TH>b<TR><TD>1<TD>2", [["a", "b"]], [["1", "2"]]),
    "omitted row tags": ("<td>1<td>2", [], [["1", "2"]]),
    "thead wins over th": ("<thead><td>a</thead><tr><th>b", [["a"]], [["b"]]),
    "th after the body began": ("<tr><td>1<tr><th>a", [], [["1"], ["a"]]),
    "rows without cells": ("<tr></tr><tr><td></td></tr><tr>", [], [[None]]),
    "spaces and entities": ("<td> a<b>b</b>\n&nbsp;c &lt;d&gt; ", [], [["ab c <d>"]]),
    "a tag inside an entity": ("<td>&l<b>t;", [], [["&lt;"]]),
    "a bare angle bracket": ("<td>1 < 2 > 0", [], [["1 < 2 > 0"]]),
    "a bracket in an attribute": ("<td title='a>b' x=\"<td>\">1", [], [["1"]]),
    "comment and script": (
        "<td>a<!-- <td>x -->b<script>'</table>'</script>c",
        [],
        [["abc"]],
    ),
    "text between cells": ("<caption>x</caption><tr>y<td>1</td>z", [], [["1"]]),
    "nested table": ("<td>a<table><tr><td>b<td>c</table>d<td>e", [], [["abcd", "e"]]),
    "hidden span in a span": (
        f"<td>a<span {HIDDEN_STYLE}>x<span>y</span>z</span>b",
        [],
        [["ab"]],
    ),
    "hidden span left open": (f"<td>a<span {HIDDEN_STYLE}>x<td>b", [], [["a", "b"]]),
    "hidden void element": (f"<td><input {HIDDEN_STYLE}>a", [], [["a"]]),
    "hidden cells": (f"<td {HIDDEN_STYLE}>x<td {HIDDEN_STYLE}>y<td>a", [], [["a"]]),
    "hidden row": (
        f"<tr {HIDDEN_STYLE}><td><table><tr><td>x</table><tr><td>a",
        [],
        [["a"]],
    ),
    "hidden section": (f"<tbody {HIDDEN_STYLE}><tr><td>x<tbody><tr><td>a", [], [["a"]]),
    "both spans": (
        "<tr><td colspan=2 rowspan=2>a<td>b<tr><td>c<tr><td>d",
        [],
        [["a", "a", "b"], ["a", "a", "c"], ["d"]],
    ),
    "span past a short row": (
        "<tr><td>a<td>b<td rowspan=9>c<tr><td>d",
        [],
        [["a", "b", "c"], ["d", None, "c"]],
    ),
    "senseless spans": ("<td colspan=x rowspan=-1>a<td colspan=0>b", [], [["a", "b"]]),
    "wide span": (
        "<td colspan=0000000001001>a<td>5<td>9",
        [],
        [["a"] * 1001 + ["5", "9"]],
    ),
    "rows spanned past the end": (
        f"<td rowspan={'9' * 5000}>a<tr><td>b",
        [],
        [["a"], ["a", "b"]],
    ),
    "a span that no row can hold": ("<td colspan=99999999999>a", None, None),
    "hidden icon": (
        f"<td><svg><path {HIDDEN_STYLE}/></svg>a<svg {HIDDEN_STYLE}/>b",
        [],
        [["ab"]],
    ),
    "icon in a hidden span": (
        f"<td><a {HIDDEN_STYLE}><svg><a/></svg>x</a>a",
        [],
        [["a"]],
    ),
    "a slash closes no span": (f"<td>a<span {HIDDEN_STYLE}/>x</span>b", [], [["ab"]]),
    "hidden paragraph": (
        f"<td><p {HIDDEN_STYLE}>x<b>y</b><p>a<p {HIDDEN_STYLE}>z<div>b</div>",
        [],
        [["ab"]],
    ),
    "hidden items": (
        f"<td><ul><li {HIDDEN_STYLE}><p>x<li>a<li {HIDDEN_STYLE}><ol><li>y</ol>z</ul>b",
        [],
        [["ab"]],
    ),
    "hidden option": (
        f"<td><select><option {HIDDEN_STYLE}>x<option>a</select>",
        [],
        [["a"]],
    ),
    "stray end tag": (f"<td><i><span {HIDDEN_STYLE}>x</b>y</i>a", [], [["a"]]),
}

# Each case is (full page HTML, expected class attribute of each parsed table).
PAGE_CASES = {
    "null": (None, []),
    "never closed": ("<table class=a></table><table class=b><td>1", ["a"]),
    "cut inside the end tag": ("<table class=a><td>1</table", []),
    "hidden table": (
        f"<table {HIDDEN_STYLE}><td><table></table></table><table></table>",
        [None],
    ),
    "in a hidden element": (
        f"<div {HIDDEN_STYLE}><table><td></div></table></div><table></table>",
        [None],
    ),
    "after a hidden icon": (
        f"<svg><path {HIDDEN_STYLE}/></svg><table></table>",
        [None],
    ),
    "after a hidden paragraph": (f"<p {HIDDEN_STYLE}>x<table></table>", [None]),
    "after a hidden last item": (
        f"<ul><li {HIDDEN_STYLE}>x</ul><table></table>",
        [None],
    ),
    "in a hidden item": (f"<ul><li {HIDDEN_STYLE}><table><td><li></table></ul>", []),
    "in an open comment": ("<!-- <table></table>", []),
    "stray end tag": ("</table><table class='a &amp; b' class=c></table>", ["a & b"]),
    "look-alike attribute": ("<table data-class=a id='class=b'></table>", [None]),
}


def pages(spark, documents):
    rows = [
        (page_id, "f", at("01-01 10:00:00.5"), html)
        for page_id, html in enumerate(documents)
    ]
    return with_tables(create_df(spark, inputs.PAGE_SCHEMA, rows), keep_html=True)


@pytest.fixture(scope="module")
def parsed(spark):
    documents = [f"<table>{case[0]}</table>" for case in TABLE_CASES.values()]
    documents += [case[0] for case in PAGE_CASES.values()]
    return dict(collect_sorted(pages(spark, documents), "html", "tables"))


@pytest.mark.parametrize("case", TABLE_CASES)
def test_parses_header_and_body_rows(parsed, case):
    inner_html, header_rows, body_rows = TABLE_CASES[case]
    [table] = parsed[f"<table>{inner_html}</table>"]
    assert (table["header_rows"], table["body_rows"]) == (header_rows, body_rows)


@pytest.mark.parametrize("case", PAGE_CASES)
def test_extracts_tables_from_page(parsed, case):
    html, expected_classes = PAGE_CASES[case]
    assert [table["table_class"] for table in parsed[html]] == expected_classes


def test_malformed_html_does_not_crash_or_hang_job(spark):
    rng = random.Random(3)
    fragments = (
        "<table class='Tst-table Table'>|</table>|<tr>|<td|<th>|>|<|'|\"|=| rowspan=3|<!--|-->|"
        f"<script>|&#|\x00|<thead>|</td>|<b {HIDDEN_STYLE}>|Player|Adds|Total|%ROST|7"
    ).split("|")
    documents = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    documents += [
        fragment * 100_000
        for fragment in ("<a", "<a b='", "<table>", "<!--", "<script>")
    ]
    documents.append(f"<table><td>&#{'9' * 5000};</table>")
    for validate in (trend_pages.boards, listing_pages.listings):
        assert len(collect_sorted(validate(pages(spark, documents)), "reason")) == len(
            documents
        )


def test_parses_board_into_typed_rows(spark):
    html = (
        "<table class=nav><td>menu</table><table class='Tst-table Table'>"
        "<tr><th>Player<th>Adds  Drops<th>Drops<th>Adds<th>Trades<th>Total&#xE004;"
        "<tr><td><i>Player Note</i> Ann Lee Bos - PG,SG 7:30 pm<td><td>60<td>1,234<td>6<td>1,300"
        "<tr><td>No new player Notes Bo De Vries NY - C<td><td>675<td>25<td>0<td>700"
        "<tr><td>Cy Roy<td><td>--</table>"
    )
    time_fetched = at("01-01 10:00:01")
    expected = [
        (0, 1, "f", time_fetched, "Ann Lee", "Bos - PG,SG", 60, 1234, 61.7, 1300),
        (0, 2, "f", time_fetched, "Bo De Vries", "NY - C", 675, 25, 1.2, 700),
        (0, 3, "f", time_fetched, "Cy Roy", None, None, None, None, None),
    ]
    assert_rows_equal(
        trend_pages.parse_snapshot_rows(trend_pages.boards(pages(spark, [html]))),
        expected,
    )


def test_listing_tables_join_by_position_and_first_table_takes_precedence(spark):
    html = (
        "<table><tr><th>Who<tr><th>PLAYER<tr><td>Ann Lee<tr><td><tr><td>Cy Roy</table>"
        "<table><tr><th>Player<th>%ROST<tr><td>x<td>29.9<tr><td>y<td>30.0</table>"
    )
    listings_df = listing_pages.extract_listing_rows(
        listing_pages.listings(pages(spark, [html]))
    )
    expected = [(0, "Ann Lee", 29.9), (1, None, 30.0), (2, "Cy Roy", None)]
    assert collect_sorted(listings_df, "row_pos", "player", "pct_rost") == expected


def test_rejects_page_with_oversized_span(spark):
    html = "<table class='Tst-table Table'><td colspan=99999999999>a</table>" * 2
    for validate in (trend_pages.boards, listing_pages.listings):
        assert collect_sorted(validate(pages(spark, [html])), "reason") == [
            ("oversized_span",)
        ]
