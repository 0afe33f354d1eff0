"""Test that operations partitioned by day match a single pass over the full series."""

from datetime import timedelta
from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardwatch.operators import rates, sequences, skew
from boardwatch.plans.rates import PREVIOUS_OBSERVATION_SQL
from boardwatch.sources import inputs
from tests.support import assert_rows_equal, at, create_df, run_sql

SCHEMA = "key string, time timestamp_ntz, value bigint"

timestamp_strategy = st.integers(0, 40).map(
    lambda step: at("03-08 00:00:00") + timedelta(hours=3 * step)
)
values = st.sampled_from([None, 1, 2])
tables = st.dictionaries(
    st.sampled_from([None, "a", "b"]),
    st.dictionaries(timestamp_strategy, values, min_size=1),
    min_size=1,
).map(lambda table: {key: sorted(series.items()) for key, series in table.items()})
fast_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


def create_keyed_df(spark, table, schema=SCHEMA):
    return create_df(
        spark, schema, [(key, *row) for key in table for row in reversed(table[key])]
    )


@fast_settings
@given(table=tables)
def test_with_lag_lead(spark, table):
    expected = []
    for key, series in table.items():
        padded = [None, *(value for _, value in series), None]
        expected += [
            (key, *row, padded[i], padded[i + 2]) for i, row in enumerate(series)
        ]
    shifts = {"previous": {"before": "value"}, "following": {"after": "value"}}
    result = sequences.with_lag_lead(
        create_keyed_df(spark, table), ["key"], ["time"], **shifts
    )
    assert_rows_equal(result, expected)


@fast_settings
@given(table=tables)
def test_preceding_aggregate_excludes_ties_and_includes_seed_rows(spark, table):
    expected = [
        (
            key,
            time,
            value,
            100
            + sum(
                prev_value or 0
                for prev_time, prev_value in series * 2
                if prev_time < time
            ),
        )
        for key, series in table.items()
        for time, value in series * 2
    ]
    df = create_keyed_df(
        spark, {key: [(None, 100), *series * 2] for key, series in table.items()}
    )
    result = sequences.with_preceding_aggregate(
        df, ["key"], "time", "sum", F.sum, F.col("value")
    )
    assert_rows_equal(result, expected)


@fast_settings
@given(table=tables)
def test_merge_runs(spark, table):
    expected = []
    for key, series in table.items():
        for value, run in groupby(series, key=lambda row: row[1]):
            run = list(run)
            expected.append((key, run[0][0], run[-1][0], value, len(run)))
    run_columns = {
        "first_time": F.col("time"),
        "last_time": F.col("time"),
        "rows": F.lit(1),
    }
    result = sequences.merge_runs(
        create_keyed_df(spark, table).withColumns(run_columns),
        keys=["key"],
        continues=lambda lag: lag("value").eqNullSafe(F.col("value")),
        measures={"value": F.min("value"), "rows": F.sum("rows")},
    )
    assert_rows_equal(result, expected)


@fast_settings
@given(left=tables, right=tables)
def test_asof_join(spark, left, right):
    tolerance = timedelta(hours=9)
    expected = []
    for key, series in left.items():
        for time, value in series:
            earliest = time - tolerance
            matches = [
                row for row in right.get(key, []) if key and earliest <= row[0] <= time
            ]
            expected.append(
                (key, time, value, *(matches[-1] if matches else (None, None)))
            )
    right_df = create_keyed_df(
        spark, right, "key string, since timestamp_ntz, offer bigint"
    )
    result = sequences.asof_join(
        create_keyed_df(spark, left), right_df, ["key"], "time", "since", tolerance
    )
    assert_rows_equal(result, expected)


def test_previous_observation_matches_sql_for_hot_and_regular_keys(spark, messy_dir):
    history = inputs.HISTORY.read(spark, messy_dir)
    is_recent = F.col("time_fetched").cast("date") >= "2024-01-01"
    recent, max_rows = history.filter(is_recent), 60
    is_hot_key = skew.build_hot_key_filter(recent, rates.SERIES, max_rows)
    assert 0 < recent.filter(is_hot_key).count() < recent.count()
    result = rates.with_previous_observation(
        recent, history.filter(~is_recent), max_series_rows=max_rows
    )
    expected = run_sql(messy_dir, PREVIOUS_OBSERVATION_SQL).filter(
        "time_fetched >= '2024-01-01'"
    )
    assert_rows_equal(result, expected.fetchall())
