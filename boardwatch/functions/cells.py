"""Column expressions for the headers and cell values of extracted HTML tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_header_row(table: Column) -> Column:
    """Return a table's column names, skipping group headers, or an empty array if it has none."""
    return F.coalesce(F.try_element_at(table["header_rows"], F.lit(-1)), F.array())


def strip_icons(headers: Column) -> Column:
    """Remove sort icons (private-use characters) and trim headers. Nulls become empty strings."""
    return F.transform(
        headers,
        lambda header: F.trim(
            F.regexp_replace(F.nvl(header, F.lit("")), r"\p{Co}", "")
        ),
    )


def normalize_headers(headers: Column) -> Column:
    """Strip icons from headers and lowercase them for layout comparison."""
    return F.transform(strip_icons(headers), F.lower)


def find_column_index(headers: Column, name: str) -> Column:
    """Return the zero-based index of the first case-insensitive match for ``name``, or null."""
    matches = F.transform(headers, lambda header: header.rlike(rf"(?i)\A\Q{name}\E\z"))
    return first_true_index(matches)


def first_true_index(flags: Column) -> Column:
    """Return the zero-based index of an array's first true value, or null if there is none."""
    return F.array_min(F.transform(flags, lambda flag, i: F.when(flag, i)))


def column_indices_excluding(headers: Column, excluded: Sequence[str]) -> Column:
    """Return the indices of all columns whose header is not in ``excluded``."""
    return F.array_compact(
        F.transform(
            headers, lambda header, i: F.when(header.isin(*excluded), None).otherwise(i)
        )
    )


def select_cells(cells: Column, indices: Column) -> Column:
    """Select the cells at ``indices``, with nulls for out-of-range indices or a null row."""
    return F.transform(indices, lambda i: F.get(cells, i))


def get_typed_cell(
    headers: Column, cells: Column, header: str, data_type: str
) -> Column:
    """Cast the cell under ``header`` to ``data_type``. Return null if it is missing or invalid.

    For non-string types, commas are treated as thousands separators.
    """
    text = F.get(cells, find_column_index(headers, header))
    return (
        text
        if data_type == "string"
        else F.replace(text, F.lit(",")).try_cast(data_type)
    )


def parse_count(text: Column) -> Column:
    """Parse an integer such as "1,234". Return null for invalid input."""
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(r"\A-?[0-9]{1,15}\z"), digits.try_cast("long"))


def parse_share(text: Column) -> Column:
    """Parse an unsigned percentage such as "41.5". Return null for invalid input."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
