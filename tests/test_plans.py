"""Test that the main query plans limit shuffles, prune scans and avoid single-partition stages."""

import re
from datetime import date

import pytest

from boardwatch.operators import rates
from boardwatch.operators.skew import MAX_KEY_ROWS
from boardwatch.operators.snapshots import with_storage_columns
from boardwatch.plans.catalogue import all_queries
from boardwatch.session import materialize
from boardwatch.sources import inputs
from boardwatch.sources.tables import AppendTable
from tests.support import at, observations, collect_sorted

QUERIES = all_queries()
FORBIDDEN_PLAN_NODES = (
    "SinglePartition",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Maximum shuffles allowed in each query plan, including small shuffles and the final sort.
SHUFFLE_COUNTS = {
    "ledger_csv_read": 0,
    "counter_rates": 1,
    "daily_max_rate": 1,
    "due_alerts": 1,
    "peak_times": 1,
    "share_of_total": 1,
    "smoothed_rates": 1,
    "zip_tables": 1,
    "history_quality": 2,
    "hourly_adds": 2,
    "rolling_rate": 2,
    "buzz_today": 3,
    "top_daily_adds": 3,
    "missed_polls": 3,
}


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"partitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_meets_shuffle_limit_and_has_no_forbidden_nodes(
    spark, sample_dir, capsys, name
):
    plan = capture_plan(QUERIES[name](spark, sample_dir), capsys)
    assert len(extract_shuffle_keys(plan)) <= SHUFFLE_COUNTS[name]
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.mark.parametrize(
    "name",
    ["snapshot_unchanged", "stale_feed_spells", "top_ten_spells", "header_drift"],
)
def test_time_series_queries_do_not_shuffle_by_feed_alone(
    spark, sample_dir, capsys, name
):
    keys = extract_shuffle_keys(capture_plan(QUERIES[name](spark, sample_dir), capsys))
    assert keys and "feed" not in keys


def test_leaderboard_prunes_columns_and_limits_before_ranking(
    spark, sample_dir, capsys
):
    plan = capture_plan(QUERIES["top_daily_adds"](spark, sample_dir), capsys)
    assert (
        "struct<feed:string,time_fetched:timestamp_ntz,player:string,adds:bigint>"
        in plan
    )
    assert re.search(r"rank\(.*, 10, Partial", plan)


def test_buzz_today_scans_history_once(spark, sample_dir, capsys, monkeypatch):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(rates, "materialize", explain_and_materialize)
    plans = capture_plan(QUERIES["buzz_today"](spark, sample_dir), capsys)
    [pushed_filters] = re.findall(r"PushedFilters: .*", plans)
    assert "LessThanOrEqual(time_fetched,2024-01-15T23:59:59)" in pushed_filters


def test_filter_from_day_prunes_older_partitions(spark, tmp_path):
    rows = [("main", at(f"01-0{day} 10:00"), 1, "Ann", day) for day in (1, 2, 3, 4)]
    observations(spark, rows[::2]).write.parquet(f"{tmp_path}/trend_snapshots.parquet")
    schema = f"{inputs.HISTORY.schema}, fetch_date date"
    table = AppendTable(spark, f"{tmp_path}/trends/history", schema, "fetch_date")
    table.write(with_storage_columns(observations(spark, rows[1::2])))
    # Add a deliberately corrupt file so that any scan that reads it fails.
    [old_partition] = tmp_path.glob("trends/history/batch=0/fetch_date=2024-01-02")
    (old_partition / "damaged.parquet").write_text("not a Parquet file")
    history = inputs.HISTORY.read(spark, str(tmp_path))
    assert collect_sorted(rates.filter_from_day(history, date(2024, 1, 3)), "adds") == [
        (3,),
        (4,),
    ]


def test_hot_key_duplicates_are_pre_aggregated(spark, capsys):
    history = spark.range(3 * MAX_KEY_ROWS).selectExpr(
        "'main' AS feed",
        "timestamp_ntz'2024-01-01' AS time_fetched",
        "1L AS buzz_index",
        "'Ann' AS player",
        "5L AS adds",
    )
    result = rates.counter_rates(history.checkpoint())
    assert any(
        "_slice" in keys for keys in extract_shuffle_keys(capture_plan(result, capsys))
    )
    assert result.count() == 1
