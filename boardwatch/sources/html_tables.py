"""Extract HTML tables from captured pages.

This is the only ingestion step that runs in Python, because nesting and spans require a stack.
It outputs raw cell text; table and column selection, casting and validation are Spark expressions.
Parsing follows browser behavior: end tags may be omitted, and comments, scripts and hidden
elements are ignored.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from boardwatch.operators.skew import drop_sparse_duplicates
from boardwatch.session import set_defaults

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_TYPE = pa.list_(pa.list_(pa.string()))
_TABLES_TYPE = pa.list_(
    pa.struct(
        [
            ("table_class", pa.string()),
            ("header_rows", _GRID_TYPE),
            ("body_rows", _GRID_TYPE),
        ]
    )
)

# Every alternative can also stop at the end of input, so truncated markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [sS](?i: cript(?=[\s/>]).*?(?:</script\s*>|\Z)
                    | tyle(?=[\s/>]).*?(?:</style\s*>|\Z) )
           | (/?[a-zA-Z][^>=]* (?: > | (?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)* >? ))
           | [!?][^>]*>?
         )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/>]+)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDDEN_STYLE = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]*)")

# The HTML standard's void elements, and the foreign elements inside which "/>" closes a tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FOREIGN_ROOTS = ("svg", "math")

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_BLOCK_TAGS = (
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul"
)
_IMPLICITLY_CLOSED_BY = {
    "p": frozenset(_BLOCK_TAGS.split()),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "rp": {"rp", "rt"},
    "rt": {"rp", "rt"},
    "option": {"option", "optgroup", "hr"},
    "optgroup": {"optgroup", "hr"},
    "head": {"body"},
}

# A page's tables are returned in a single row, so cap the bytes that span expansion can add.
MAX_SPANNED_BYTES = 128 * 1024**2
_CELL_OVERHEAD_BYTES = 16

# As Python objects, tables use many times the memory of their HTML. Limit each worker's input
# batches to a few megabytes, and return the parsed tables in even smaller chunks.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
CHUNK_BYTES = 1024**2

_TABLE, _SECTION, _ROW, _CELL, _CONTENT = range(5)
_TAG_LEVELS = {
    "table": _TABLE,
    "thead": _SECTION,
    "tbody": _SECTION,
    "tfoot": _SECTION,
    "tr": _ROW,
    "th": _CELL,
    "td": _CELL,
}


class _Tag(NamedTuple):
    name: str
    level: int
    opens: bool
    self_closing: bool
    hidden: bool
    css_class: str | None
    spans: tuple[float, float] | None


_Token = tuple[_Tag, str]


class _Row(NamedTuple):
    in_head: bool
    tags: list[_Tag]
    cells: list[list[str]]


class _SpanBudget:
    """The remaining byte budget for a page's colspan and rowspan expansion."""

    def __init__(self) -> None:
        self.left = MAX_SPANNED_BYTES

    def take(self, text: str | None, num_cells: float) -> None:
        size = num_cells * (len((text or "").encode()) + _CELL_OVERHEAD_BYTES)
        if size > self.left:
            raise OverflowError
        self.left -= size


def with_tables(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Deduplicate pages and add ``tables``, an array of (table_class, header_rows, body_rows).

    Spans are fully expanded. A table that exceeds the page's span budget is treated as malformed
    and has null rows. Also adds ``has_html``, and drops ``html`` unless ``keep_html`` is set.
    """
    drop_cols = [] if keep_html else ["html"]

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_tag = lru_cache(maxsize=4096)(_parse_tag)
        for batch in batches:
            tables, buffered_bytes = [], 0
            for end, page in enumerate(batch["html"], 1):
                html, budget = page.as_py() or "", _SpanBudget()
                tables.append(
                    _parse_tables(
                        _filter_visible_tokens(_tokenize(html, parse_tag)), budget
                    )
                )
                buffered_bytes += len(html) + MAX_SPANNED_BYTES - budget.left
                if end == len(batch) or buffered_bytes >= CHUNK_BYTES:
                    chunk = batch[end - len(tables) : end].drop_columns(drop_cols)
                    yield chunk.append_column("tables", pa.array(tables, _TABLES_TYPE))
                    tables, buffered_bytes = [], 0

    set_defaults(pages.sparkSession, ARROW_DEFAULTS)
    has_html = F.coalesce(F.col("html") != "", F.lit(False)).alias("has_html")
    pages = drop_sparse_duplicates(pages, "page_id").select(*pages.columns, has_html)
    tables_field = StructField("tables", from_arrow_type(_TABLES_TYPE))
    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop(*drop_cols).schema, tables_field])
    )


def _parse_tables(tokens: Iterator[_Token], budget: _SpanBudget) -> list[dict]:
    """Parse a page's closed top-level tables, flattening nested tables into their cell's text."""
    tables, rows = [], []
    depth, in_head = 0, False
    css_class = row = cell = None
    for tag, text in tokens:
        level = tag.level
        if level == _CONTENT:
            pass
        elif level == _TABLE and tag.opens:
            depth += 1
            if depth == 1:
                css_class = tag.css_class
                rows = []
                row = None
                in_head = False
        elif level == _TABLE and depth:
            depth -= 1
            if depth == 0:
                tables.append(_build_table(css_class, rows, budget))
                cell = None
        elif depth == 1:
            cell = None
            if level == _SECTION:
                in_head = tag.opens and tag.name == "thead"
                row = None
            elif level == _ROW:
                row = None
            elif tag.opens:
                if row is None:
                    row = _Row(in_head, [], [])
                    rows.append(row)
                cell = []
                row.tags.append(tag)
                row.cells.append(cell)
        if text and cell is not None:
            cell.append(_decode_entities(text) if "&" in text else text)
    return tables


def _tokenize(html: str, parse_tag: Callable[[str | None], _Tag]) -> Iterator[_Token]:
    """Return (tag, following text) pairs. Comments, scripts and styles become unnamed tags."""
    parts = _MARKUP.split(html)
    return zip(map(parse_tag, parts[1::2]), parts[2::2])


def _parse_tag(source: str | None) -> _Tag:
    if source is None or not source.endswith(">"):
        return _Tag("", _CONTENT, False, False, False, None, None)
    name_match = _TAG_NAME.match(source)
    name = name_match[1].lower()
    is_start_tag = source[0] != "/"
    matches = _ATTRIBUTE.findall(source, name_match.end()) if is_start_tag else []
    attrs = {
        key.lower(): _decode_entities("".join(value))
        for key, *value in reversed(matches)
    }
    colspan, rowspan = (
        _parse_span(attrs.get(key, "")) for key in ("colspan", "rowspan")
    )
    return _Tag(
        name=name,
        level=_TAG_LEVELS.get(name, _CONTENT),
        opens=is_start_tag,
        self_closing=source.endswith("/>"),
        hidden=name not in _VOID_TAGS
        and bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        css_class=attrs.get("class"),
        spans=(colspan, rowspan) if colspan > 1 or rowspan > 1 else None,
    )


def _parse_span(value: str) -> float:
    """Parse a colspan or rowspan, defaulting to 1. Uses float, which has no digit limit."""
    span_match = _SPAN.match(value)
    return float(span_match[1]) if span_match else 1


def _decode_entities(text: str) -> str:
    """Decode HTML entities, or return the text unchanged if one exceeds Python's digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _filter_visible_tokens(tokens: Iterator[_Token]) -> Iterator[_Token]:
    """Yield the tokens that are outside hidden elements."""
    ancestors = Counter()
    for token in tokens:
        while token and token[0].hidden:
            token = _skip_element(token, tokens, ancestors)
        if token:
            if (tag := token[0]).level == _CONTENT and not tag.self_closing:
                ancestors[tag.name] += tag.opens or -(ancestors[tag.name] > 0)
            yield token


def _skip_element(
    start: _Token, tokens: Iterator[_Token], ancestors: Counter
) -> _Token | None:
    """Consume an element and return the first token after it, or None at the end of the page.

    An element ends at its end tag, at a start tag that implicitly closes it, or when one of its
    ``ancestors`` ends. Tags inside a nested table cannot close it.
    """
    element, text = start
    stack, open_counts, table_depth = [], Counter(), 0

    def is_empty_element(tag: _Tag) -> bool:
        roots = (root for root in _FOREIGN_ROOTS if tag.self_closing)
        foreign = any(
            r in (tag.name, element.name) or ancestors[r] or open_counts[r]
            for r in roots
        )
        return foreign or tag.name in _VOID_TAGS

    def close_innermost() -> str:
        open_counts[stack[-1]] -= 1
        return stack.pop()

    if is_empty_element(element):
        return _parse_tag(None), text
    for tag, text in tokens:
        if table_depth:
            table_depth += (tag.level == _TABLE) * (1 if tag.opens else -1)
            continue
        if element.level == _CONTENT and tag.opens:
            while stack and tag.name in _IMPLICITLY_CLOSED_BY.get(stack[-1], ()):
                close_innermost()
            if not stack and tag.name in _IMPLICITLY_CLOSED_BY.get(element.name, ()):
                return tag, text
        if tag.level == _TABLE and tag.opens:
            table_depth = 1
        elif tag.level == _TABLE == element.level:
            return _parse_tag(None), text
        elif tag.level <= min(element.level, _CELL):
            return tag, text
        elif element.level != _CONTENT or is_empty_element(tag):
            continue
        elif tag.opens:
            stack.append(tag.name)
            open_counts[tag.name] += 1
        elif open_counts[tag.name]:
            while close_innermost() != tag.name:
                continue
        elif tag.name == element.name:
            return _parse_tag(None), text
        elif ancestors[tag.name]:
            return tag, text
    return None


def _build_table(css_class: str | None, rows: list[_Row], budget: _SpanBudget) -> dict:
    """Build a table, using ``thead`` rows as the header, or else the leading all-``th`` rows."""
    header_flags = [row.in_head for row in rows]
    if not any(header_flags):
        for row_idx, row in enumerate(rows):
            if any(tag.name != "th" for tag in row.tags):
                break
            header_flags[row_idx] = True
    try:
        grid = list(_expand_spans(rows, budget))
    except OverflowError:
        return {"table_class": css_class}
    table = {"table_class": css_class, "header_rows": [], "body_rows": []}
    for values, is_header in zip(grid, header_flags):
        table["header_rows" if is_header else "body_rows"].append(values)
    return table


def _expand_spans(rows: list[_Row], budget: _SpanBudget) -> Iterator[list[str | None]]:
    """Yield each row's cell values, repeating a spanning cell in every position it covers."""
    rowspans: dict[int, tuple[str | None, float]] = {}
    for row_idx, row in enumerate(rows):
        cell_texts = [
            " ".join("".join(fragments).split()) or None for fragments in row.cells
        ]
        if not rowspans and not any([tag.spans for tag in row.tags]):
            yield cell_texts
            continue
        spanned = {col: text for col, (text, _) in rowspans.items()}
        rowspans = {
            col: (text, n_rows - 1)
            for col, (text, n_rows) in rowspans.items()
            if n_rows > 1
        }
        values = []
        for tag, text in zip(row.tags, cell_texts):
            colspan, rowspan = tag.spans or (1, 1)
            budget.take(text, colspan * min(rowspan, len(rows) - row_idx) - 1)
            for _ in range(int(colspan)):
                while len(values) in spanned:
                    values.append(spanned[len(values)])
                if rowspan > 1:
                    rowspans[len(values)] = (text, rowspan - 1)
                values.append(text)
        yield values + [
            spanned.get(col) for col in range(len(values), max(spanned, default=-1) + 1)
        ]
