"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardwatch.sources import files, inputs
from boardwatch.sources.tables import SEED_BATCH

INPUT_TABLES = [
    table for table in vars(inputs).values() if isinstance(table, inputs.InputTable)
]


def at(text):
    """Parse a string such as "01-15 10:00:00" as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _to_arrow_table(schema, rows):
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def write_inputs(data_dir, rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = _to_arrow_table(table.schema, rows_by_table.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def observations(spark, rows):
    """Create a history DataFrame from (feed, time, buzz_index, player, adds) with no ingestion lag."""
    columns = ("feed", "time_fetched", "buzz_index", "player", "adds")
    records = [dict(zip(columns, row), time_stored=row[1]) for row in rows]
    return create_df(spark, inputs.HISTORY.schema, records)


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Return the rows as tuples, sorted with nulls first."""

    def get_sort_key(value):
        if isinstance(value, float):
            return True, f"{value:.6g}"
        return value is not None, repr(value) if isinstance(value, list) else value

    return sorted(map(tuple, rows), key=lambda row: list(map(get_sort_key, row)))


def assert_rows_equal(df, expected):
    """Assert that ``df`` equals ``expected`` in any row order, comparing doubles to nine digits."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir`` and return the relation."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(sql)


def read_records(data_dir, table):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stopping_before(table):
    """Inject and expect a crash after a batch of ``table`` is staged but before it is published."""
    original_publish = files.publish

    def publish_or_crash(spark, staging_path, target_path):
        if target_path.startswith(f"{table.path}/") and not target_path.endswith(
            f"={SEED_BATCH}"
        ):
            raise SimulatedCrash("stopped on purpose")
        original_publish(spark, staging_path, target_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", publish_or_crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def make_board_html(adds):
    """Return the HTML for a trend page with one player."""
    rows = f"<tr><th>Player<th>Adds<th>Total<tr><td>Ann Lee<td>{adds}"
    return f"<table class='Tst-table Table'>{rows}</table>"
