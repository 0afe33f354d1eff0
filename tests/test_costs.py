"""Shuffle, sort and memory costs of jobs. All rows and pages are synthetic test data."""

import re
from datetime import datetime, timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boardwatch.jobs.incremental import RepairedRates
from boardwatch.jobs.retention import Retention
from boardwatch.jobs.trend_poll import TrendPollJob
from boardwatch.operators import momentum, quality, rates, skew, snapshots
from boardwatch.rules import BuzzRule
from boardwatch.session import materialize
from boardwatch.sources import files, inputs, schemas
from boardwatch.sources.html_tables import with_tables
from boardwatch.sources.ledger_csv import LEDGER_SCHEMA, CsvLedgerStore
from boardwatch.streaming import history, leagues
from boardwatch.streaming.replay import Replay
from tests.support import at, make_board_html, create_df, observations, collect_sorted
from tests.test_plans import capture_plan, extract_shuffle_keys

POLLS = [
    ("main", at(f"01-0{day} 10:00"), 1, "Ann", adds)
    for day, adds in ((1, 5), (2, 5), (3, 9))
]


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        table_name = path.partition("/_staging/")[0].rpartition("/")[2]
        plans[table_name] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def with_read_counter(df, counter):
    """Wrap ``df`` so that each scan adds its row count to the ``counter`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_collated_job(spark, output_dir):
    feeds_df = create_df(spark, inputs.FEEDS.schema, [])
    return TrendPollJob(spark, str(output_dir), feeds_df, BuzzRule(collated=True))


@pytest.mark.usefixtures("no_broadcasts")
def test_replay_writes_history_with_one_shuffle(spark, tmp_path, write_plans):
    job = TrendPollJob(spark, str(tmp_path), create_df(spark, inputs.FEEDS.schema, []))
    job.replay_stored(observations(spark, POLLS * 2))
    assert collect_sorted(job.history.read(), "time_fetched", "adds") == [
        (at("01-01 10:00"), 5),
        (at("01-03 10:00"), 9),
    ]
    assert len(extract_shuffle_keys(write_plans["history"])) == 1


def test_replay_scans_snapshots_four_times_and_history_twice(
    spark, tmp_path, monkeypatch
):
    job = make_collated_job(spark, tmp_path)
    input_reads, history_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    read_batch = job.history.read_batch
    monkeypatch.setattr(
        job.history,
        "read_batch",
        lambda batch: with_read_counter(read_batch(batch), history_reads),
    )
    job.replay_stored(with_read_counter(observations(spark, POLLS), input_reads))
    assert (input_reads.value, history_reads.value) == (
        4 * len(POLLS),
        2 * job.history.read().count(),
    )


def test_replay_splits_series_skewed_only_after_name_normalization(
    spark, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(skew, "MAX_KEY_ROWS", 3)
    names = ["José", "JOSE", "jose", "Jose"]
    rows = [
        ("main", at(f"01-01 10:0{n}"), 1, name, 20 * n) for n, name in enumerate(names)
    ]
    job = make_collated_job(spark, tmp_path)
    job.replay_stored(observations(spark, rows))
    assert any("_slice" in keys for keys in extract_shuffle_keys(write_plans["ledger"]))
    assert collect_sorted(job.ledger.read(), "time_fetched", "player") == [
        (at("01-01 10:01"), "JOSE")
    ]


def test_table_parser_yields_small_arrow_batches(spark, monkeypatch):
    pages_df = create_df(spark, inputs.PAGE_SCHEMA, [])
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, parse, schema: parse)
    batch = pa.record_batch(
        {"html": [make_board_html(n) + " " * 100_000 for n in range(50)]}
    )
    output_batches = list(with_tables(pages_df)([batch]))
    tables = pa.Table.from_batches(output_batches)["tables"].to_pylist()
    assert [table["body_rows"] for [table] in tables] == [
        [["Ann Lee", str(n)]] for n in range(50)
    ]
    assert max(map(len, output_batches)) == 11
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"


def test_late_row_detection_uses_one_shuffle(spark, capsys):
    latest_df = create_df(
        spark, schemas.LATEST_FETCH_TIMES, [("main", "Ann", at("01-02 10:00"))]
    )
    flagged_df = quality.with_lateness(observations(spark, POLLS * 2), latest_df)
    assert extract_shuffle_keys(capture_plan(flagged_df, capsys)) == ["player, feed"]
    assert collect_sorted(flagged_df, "time_fetched", "newest_seen", "late") == [
        (at(f"01-0{day} 10:00"), at("01-02 10:00"), day == 1) for day in (1, 2, 3)
    ]


def test_late_rows_job_scans_batch_twice_and_computes_lateness_once(
    spark, tmp_path, monkeypatch
):
    job = history.LateRowsJob(spark, str(tmp_path))
    input_reads, lateness_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    job.apply(observations(spark, POLLS[1:2]), 0)
    monkeypatch.setattr(
        history,
        "with_lateness",
        lambda *args: with_read_counter(quality.with_lateness(*args), lateness_reads),
    )
    job.apply(with_read_counter(observations(spark, POLLS[::2]), input_reads), 1)
    assert (input_reads.value, lateness_reads.value) == (4, 2)
    assert collect_sorted(job.late.read(), *rates.OBSERVATION) == POLLS[:1]
    assert collect_sorted(job.on_time.read(), *rates.OBSERVATION) == POLLS[1:]


@pytest.mark.parametrize("max_rows", [100, 3], ids=["ordinary", "hot"])
def test_late_rows_job_handles_null_keys_duplicates_and_empty_batch(
    spark, tmp_path, monkeypatch, write_plans, max_rows
):
    monkeypatch.setattr(skew, "MAX_KEY_ROWS", max_rows)
    old_ts, middle_ts, new_ts = (time for _, time, *_ in POLLS)

    def make_rows(*times):
        keys = product([None, "main"], times, [None, "", "Ann"])
        return [(feed, time, 1, player, None) for feed, time, player in keys]

    job = history.LateRowsJob(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [make_rows(middle_ts), [], make_rows(None, old_ts, new_ts)]
    ):
        job.apply(observations(spark, rows * 2), batch_id)
    assert collect_sorted(job.late.read(), *rates.OBSERVATION) == make_rows(old_ts)
    assert set(collect_sorted(job.late.read(), "newest_seen")) == {(middle_ts,)}
    assert collect_sorted(job.on_time.read(), *rates.OBSERVATION) == make_rows(
        middle_ts, new_ts
    )
    assert collect_sorted(job.newest.read()) == [
        (row[0], row[3], new_ts) for row in make_rows(new_ts)
    ]
    assert ("_day" in write_plans["late_rows"]) == (max_rows == 3)


@pytest.mark.parametrize("copies", [0, 2])
def test_smoothing_matches_with_and_without_period_partitioning(spark, copies):
    # One spike, then a flat counter, so the rate decays over many periods, some of them empty.
    hours = [0, 1, 1.5, 47.9, 48, 49, 200, 201, 700, 1000, 1300, 5000]
    rows = [
        (feed, at("01-01 00:00") + timedelta(hours=hour), 1, player, min(n, 2) * 10**15)
        for feed, player in product(["main", None], ["Ann", "", None])
        for n, hour in enumerate(hours)
    ]
    rows += [
        ("main", None, 1, "Ann", 7),
        ("main", at("12-01 00:00"), None, "Ann", None),
    ]
    rates_df = rates.counter_rates(observations(spark, rows * copies))
    by_period, unsplit, mixed = (
        collect_sorted(momentum.smoothed_rates(rates_df, floor=0, is_long=is_long))
        for is_long in (True, False, F.col("player") == "Ann")
    )
    assert by_period == unsplit == mixed
    expected_keys = [
        ("main", player) for player in ("", "Ann") for _ in hours[1:] if copies
    ]
    assert [row[:2] for row in unsplit] == expected_keys


def test_quality_report_avoids_per_row_hash_aggregation(spark, capsys):
    same_name_row = ("main", at("01-01 10:00"), 3, "Ann", None)
    report_df = quality.history_quality(
        observations(spark, [POLLS[0], same_name_row, POLLS[0]])
    )
    assert not re.search(r"Keys \[\d+\]: .*player#", capture_plan(report_df, capsys))
    assert collect_sorted(report_df.drop("feed", "date")) == [
        (2, 1, 0, 2, 0, 0, 1, 1, 1)
    ]


def test_writing_initial_and_repaired_rates_adds_no_shuffle(
    spark, tmp_path, write_plans
):
    job = RepairedRates(spark, str(tmp_path))
    job.create(observations(spark, POLLS[::2]))
    assert extract_shuffle_keys(write_plans["repaired_rates"]) == ["player, feed"]
    job.apply(observations(spark, POLLS[:2]), batch=0)
    assert extract_shuffle_keys(write_plans["repaired_rates"]) == []
    times = [time for _, time, *_ in POLLS]
    actual = collect_sorted(job.table.read(), "time_fetched", "prev_time_fetched")
    assert actual == list(zip(times, [None, *times]))


def test_direct_ledger_writes_match_spark_writer(spark, tmp_path, monkeypatch):
    names = ['Ed "Q".', "Flo, J.", " L. ", "Zoë 😀.", "a\\b", "a\rb", "#1 X.", "", None]
    entries = [
        (feed, name, 41.5, at("01-01 07:00")) for feed in ("a", "é/=") for name in names
    ]
    cooldown_files = [("edited", "header\r\nline\n"), ("blank", ""), ("unknown", None)]

    def write_and_read_back(output_dir):
        store = CsvLedgerStore(spark, str(output_dir))
        store.write(create_df(spark, LEDGER_SCHEMA, [*entries, ("a", "No S.")]))
        store.install(create_df(spark, inputs.COOLDOWN_FILES.schema, cooldown_files))
        paths = output_dir.glob("batch=*/_files/league=*/*")
        return sorted(
            (path.parent.name, path.suffix, path.read_bytes()) for path in paths
        )

    direct_output = write_and_read_back(tmp_path / "a mount")
    assert len(direct_output) == 5 and not list(
        tmp_path.glob("*/batch=*/_files/_SUCCESS")
    )
    monkeypatch.setattr(files, "local_path", lambda spark, path: None)
    assert write_and_read_back(tmp_path / "remote") == direct_output


def test_single_late_row_does_not_checkpoint_entire_batch(spark, tmp_path, monkeypatch):
    job = history.RatesJob(spark, str(tmp_path))
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    job.apply(observations(spark, POLLS[1:2]), 0)
    monkeypatch.setattr(history, "materialize", materialize_and_count)
    newer_rows = [
        ("main", at(f"01-03 10:{minute}"), 1, "Ann", minute) for minute in range(10, 60)
    ]
    job.apply(observations(spark, [POLLS[0], *newer_rows]), 1)
    assert max(row_counts) == 1
    times = [time for _, time, *_ in POLLS[:2] + newer_rows]
    actual = collect_sorted(job.current(), "time_fetched", "prev_time_fetched")
    assert actual == list(zip(times, [None, *times]))


def test_snapshot_diff_uses_no_join(spark, capsys):
    boards = {1: ["Ann", "Bo", "Ann"], 2: ["Bo", "Ann", "Bo"], 3: [None], 4: ["Cy"]}
    rows = [
        ("main", at(f"01-0{day} 10:00"), rank, player, 5)
        for day, players in boards.items()
        for rank, player in enumerate(players, 1)
    ]
    changes_df = snapshots.snapshot_diff(observations(spark, rows * 2))
    assert "Join" not in capture_plan(changes_df, capsys)
    assert [(time.day, *rest) for _, time, *rest in collect_sorted(changes_df)] == [
        (2, "Ann", "moved", 2, 1),
        (2, "Bo", "moved", 1, 2),
        (3, "Ann", "left", None, 2),
        (3, "Bo", "left", None, 1),
        (4, "Cy", "entered", 1, None),
    ]


def test_retention_shuffles_each_row_once(spark, tmp_path, write_plans):
    retention = Retention(spark, str(tmp_path))
    retention.run(observations(spark, POLLS * 2), at("01-03 00:00"))
    assert [
        len(extract_shuffle_keys(write_plans[table])) for table in ("archive", "live")
    ] == [1, 1]
    assert collect_sorted(retention.read(), "time_fetched", "store", "reason") == [
        (at("01-01 10:00"), "archive", None),
        (at("01-02 10:00"), "live", "last_observation"),
        (at("01-03 10:00"), "live", "recent"),
    ]


def test_history_read_defaults_to_small_partitions_unless_configured(spark, tmp_path):
    observations(spark, POLLS).write.parquet(f"{tmp_path}/trend_snapshots.parquet")
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(conf_keys[0], "1g")
    for session, expected in (
        (default_session, ["16m", "16m"]),
        (tuned_session, ["1g", "16m"]),
    ):
        assert inputs.HISTORY.read(session, str(tmp_path)).count() == len(POLLS)
        assert [session.conf.get(key) for key in conf_keys] == expected


def test_replay_partitions_rows_by_load_without_sorting(spark, tmp_path):
    Replay(str(tmp_path)).source(observations(spark, POLLS * 2))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "_waiting" in plan and not re.search(r"\bSort\b", plan)
    staged_df = spark.read.parquet(
        *map(str, tmp_path.glob("inboxes/*/_waiting/load=*"))
    )
    assert collect_sorted(staged_df) == collect_sorted(observations(spark, POLLS * 2))


def test_in_order_batch_is_scanned_twice_and_shuffles_one_name_column(
    spark, tmp_path, write_plans
):
    job = history.RatesJob(spark, str(tmp_path))
    input_reads = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            input_reads.add(len(batch))
            yield batch

    job.apply(observations(spark, POLLS[:1]), 0)
    assert not re.search(r"Window .*spelling#", write_plans["rates"], re.DOTALL)
    job.apply(
        observations(spark, POLLS[1:]).mapInArrow(count_rows, inputs.HISTORY.schema), 1
    )
    assert input_reads.value == 2 * len(POLLS[1:])
    actual = collect_sorted(job.current(), "spelling", "prev_adds", "adds")
    assert actual == [("Ann", None, 5), ("Ann", 5, 5), ("Ann", 5, 9)]
    assert collect_sorted(job.last_rows.read()) == POLLS[2:]


def test_series_summary_keeps_latest_row_without_sorting(spark, capsys):
    times = [
        None,
        datetime(1969, 7, 20),
        at("01-01 10:00"),
        at("01-01 10:00:00.000001"),
    ]
    ranks = [None, -(2**63), -1, 0, 2**20 - 1, 2**20, 2**63 - 1]
    pairs = list(combinations(product([*times, at("12-31 10:00")], ranks), 2))
    older_rows = [("main", *first, str(n), 1) for n, (first, _) in enumerate(pairs)]
    newer_rows = [
        ("main", *second, str(n), None) for n, (_, second) in enumerate(pairs)
    ]
    summary_df = rates.summarize_series_blocks(
        observations(spark, older_rows + newer_rows + older_rows)
    )
    assert "Sort" not in capture_plan(summary_df, capsys)
    assert set(
        collect_sorted(rates.last_observations(summary_df), *rates.OBSERVATION)
    ) == set(newer_rows)
    assert set(
        collect_sorted(summary_df.groupBy("player").sum("rows"), "sum(rows)")
    ) == {(3,)}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("bits, reaching", [(2**25, 1), (1, 50)], ids=["roomy", "full"])
def test_listings_are_prefiltered_before_alert_join(
    spark, tmp_path, monkeypatch, bits, reaching
):
    join_input_counts = []

    def count_and_lookup(df, lookup_df, keys):
        join_input_counts.append(df.count())
        return skew.lookup(df, lookup_df, keys)

    monkeypatch.setattr(leagues, "lookup", count_and_lookup)
    monkeypatch.setattr(skew, "FILTER_BITS", bits)
    feeds_df = create_df(spark, inputs.FEEDS.schema, [("league", "league", "main")])
    listing_rows = [
        ("league", at("01-02 07:00"), n, f"P{n}", "FA", 50.0) for n in range(50)
    ]
    alerts_df = create_df(
        spark, schemas.BUZZ_ALERTS, [("main", None, "P7", at("01-01 23:00"))]
    )
    job = leagues.StillAvailableJob(spark, str(tmp_path), feeds_df)
    job.apply(
        leagues.union_listings_and_alerts(
            create_df(spark, inputs.LISTINGS.schema, listing_rows), alerts_df
        ),
        0,
    )
    assert join_input_counts == [reaching]
    assert collect_sorted(job.table.read(), "row_pos", "alert_time") == [
        (7, at("01-01 23:00"))
    ]
