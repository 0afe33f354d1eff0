"""Tests for output tables, CSV ledgers, raw file ingestion and the shared checkpoint directory."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from boardwatch import session
from boardwatch.sources import captures, inputs, tables
from boardwatch.sources.ledger_csv import (
    LEDGER_SCHEMA,
    CsvLedgerStore,
    filter_player_entries,
)
from boardwatch.sources.tables import (
    AppendTable,
    DatePartitionedTable,
    UpsertTable,
    OverwriteTable,
)
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    stopping_before,
    collect_sorted,
)

SCHEMA = "key string, date date, value bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
OLD = ("a", MONDAY, 1)
KEPT = ("b", TUESDAY, 2)
NEW = ("c", MONDAY, 3)
EXPECTED_BY_TABLE_TYPE = {
    AppendTable: [OLD, KEPT, NEW],
    OverwriteTable: [NEW],
    DatePartitionedTable: [KEPT, NEW],
}


@pytest.mark.parametrize("kind", EXPECTED_BY_TABLE_TYPE)
def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.write(create_df(spark, SCHEMA, [OLD, KEPT]))

    with stopping_before(table):
        table.write(create_df(spark, SCHEMA, [NEW]), batch=1)
    assert collect_sorted(table.read()) == [OLD, KEPT]

    table.write(create_df(spark, SCHEMA, [NEW]), batch=1)
    table.write(create_df(spark, SCHEMA, [OLD]), batch=1)
    assert collect_sorted(table.read()) == EXPECTED_BY_TABLE_TYPE[kind]
    assert collect_sorted(table.read(before=1)) == [OLD, KEPT]


def test_append_table_writes_plain_parquet_and_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by="date")
    for rows in ([OLD, KEPT], [KEPT, NEW], [NEW]):
        table.append_new(create_df(spark, SCHEMA, rows), ["key"])
    assert collect_sorted(spark.read.parquet(table.path), "key", "date", "value") == [
        OLD,
        KEPT,
        NEW,
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    for batch_id, rows in enumerate([[OLD, KEPT, NEW], [("a", MONDAY, 9)], []]):
        table.upsert(create_df(spark, SCHEMA, rows), batch_id, ["key"])
    assert collect_sorted(table.read()) == [("a", MONDAY, 9), KEPT, NEW]
    assert [path.name for path in tmp_path.glob("batch=1/date=*")] == [
        "date=2024-01-01"
    ]


@pytest.mark.parametrize(
    "kind, folders",
    [
        (AppendTable, []),
        (OverwriteTable, ["batch=0", "batch=1"]),
        (DatePartitionedTable, ["batch=0/date=2024-01-01", "batch=1"]),
    ],
)
def test_superseded_excludes_folders_read_by_latest_batch(
    spark, tmp_path, kind, folders
):
    table = kind(spark, str(tmp_path), SCHEMA)
    for rows in ([OLD, KEPT], [NEW], [NEW], [NEW, KEPT]):
        table.write(create_df(spark, SCHEMA, rows))
    assert table.superseded() == [f"{tmp_path}/{folder}" for folder in folders]


def test_csv_ledgers_round_trip_edge_case_names_and_feeds(spark, tmp_path):
    names = [
        'Ed "Q".',
        "Flo, J.",
        " L. ",
        "Zoë 😀.",
        "a\\b",
        "two\nlines",
        "#1 X.",
        "name",
    ]
    times = [at("01-01 07:00:00"), at("03-10 02:30:00.000001")]
    rows = [
        (feed, name, roster_share, time)
        for feed in (
            "007",
            "",
            "é/=% +",
            "__HIVE_DEFAULT_PARTITION__",
            "Московская лига" * 20,
        )
        for name in names
        for roster_share, time in zip((41.55, 1e20), times)
    ]
    store = CsvLedgerStore(spark, str(tmp_path))
    store.write(create_df(spark, LEDGER_SCHEMA, rows * 2))
    assert_rows_equal(filter_player_entries(store.read()), rows * 2)


def test_csv_ledger_overwrite_is_atomic_and_preserves_other_feeds(spark, tmp_path):
    target_row, other_row = (
        (feed, "Ann L.", 41.5, at("01-12 07:00:09.25")) for feed in ("one", "other")
    )
    store = CsvLedgerStore(spark, str(tmp_path))
    store.write(create_df(spark, LEDGER_SCHEMA, [target_row, other_row]))
    ledger_path = Path(urlparse(store.file_of("one")).path)
    assert (
        ledger_path.read_text()
        == "name,%rost,time_fetched\nAnn L.,41.5,2024-01-12 07:00:09.25\n"
    )

    empty_ledger_df = create_df(spark, LEDGER_SCHEMA, [("one",)])
    with stopping_before(store.manifest):
        store.write(empty_ledger_df)
    assert collect_sorted(filter_player_entries(store.read())) == [
        target_row,
        other_row,
    ]

    store.write(empty_ledger_df)
    assert collect_sorted(filter_player_entries(store.read())) == [other_row]
    assert set(collect_sorted(store.read(), "feed")) == {("one",), ("other",)}


def test_ledger_read_reflects_current_file_contents(spark, tmp_path):
    feeds = ["blanked", "edited", "removed", "reset", "untouched"]
    store = CsvLedgerStore(spark, str(tmp_path))
    sent_at = at("01-12 07:00")
    for name in ("Old N.", "Ann L."):
        store.write(
            create_df(
                spark, LEDGER_SCHEMA, [(feed, name, 41.5, sent_at) for feed in feeds]
            )
        )
    paths = {feed: Path(urlparse(store.file_of(feed)).path) for feed in feeds[:3]}
    paths["blanked"].write_text("")
    # The malformed line is synthetic test data.
    paths["edited"].write_text(
        "header\r\nBo R.,50,2024-01-01 07:00:00\r\nbroken,line\r\n"
    )
    shutil.rmtree(paths["removed"].parent)
    store.reset(create_df(spark, "feed string", [("reset",)]))
    assert collect_sorted(store.read(), "feed", "name") == [
        ("blanked", None),
        ("edited", None),
        ("edited", "Bo R."),
        ("untouched", None),
        ("untouched", "Ann L."),
    ]
    assert store.file_of("reset") is None


def test_upsert_table_writes_only_changes_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 4)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    null_key_row = (None, MONDAY, 7)
    table.write(create_df(spark, SCHEMA, [OLD, OLD, KEPT, NEW, (None, MONDAY, 0)]))
    table.write(create_df(spark, SCHEMA, [null_key_row]))
    table.write(
        create_df(spark, SCHEMA, [OLD]), cleared=create_df(spark, SCHEMA, [OLD, NEW])
    )
    assert spark.read.parquet(f"{tmp_path}/batch=1").count() == 1
    assert collect_sorted(
        table.read_for(create_df(spark, SCHEMA, [null_key_row, NEW]))
    ) == [null_key_row]
    for _ in range(2):
        assert collect_sorted(table.read()) == [null_key_row, OLD, KEPT]
        table.write(create_df(spark, SCHEMA, [KEPT]))
    assert table.superseded() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in range(3)
    ]


def test_upsert_can_clear_a_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.upsert(create_df(spark, SCHEMA, [OLD, KEPT]), 0, ["key"])
    table.upsert(
        create_df(spark, SCHEMA, []),
        1,
        ["key"],
        cleared=create_df(spark, SCHEMA, [OLD]),
    )
    assert collect_sorted(table.read()) == [KEPT]


def test_only_ledger_inputs_are_optional(spark, tmp_path):
    for table in (inputs.BUZZ_LEDGER, inputs.COOLDOWN_FILES):
        assert table.read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        inputs.HISTORY.read(spark, str(tmp_path))


def test_input_table_includes_rows_appended_by_jobs(spark, tmp_path):
    input_row, appended_row = (
        ("main", player, at("01-01 10:00:00")) for player in ("Ann Lee", "Bo Roy")
    )
    schema = inputs.BUZZ_LEDGER.schema
    create_df(spark, schema, [input_row]).write.parquet(
        f"{tmp_path}/buzz_ledger.parquet"
    )
    AppendTable(spark, f"{tmp_path}/trends/ledger", schema).write(
        create_df(spark, schema, [appended_row])
    )
    assert collect_sorted(inputs.BUZZ_LEDGER.read(spark, str(tmp_path))) == [
        input_row,
        appended_row,
    ]


def test_reads_raw_files_into_dataframes(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "12_2024-01-15T073005.25.html").write_text("<p>\n</p>")
    (tmp_path / "league 1.csv").write_text("name,%rost,time_fetched\n")
    expected_pages = [(12, "a b+c", at("01-15 07:30:05.25"), "<p>\n</p>")]
    assert (
        collect_sorted(captures.read_page_files(spark, str(tmp_path))) == expected_pages
    )
    expected_ledgers = [("league 1", "name,%rost,time_fetched\n")]
    assert (
        collect_sorted(captures.read_ledger_files(spark, str(tmp_path)))
        == expected_ledgers
    )

    (tmp_path / "stray.html").write_text("<p>")
    with pytest.raises(Exception, match="misnamed page file"):
        captures.read_page_files(spark, str(tmp_path)).collect()


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(session.get_work_folder(spark, "test")).parent == checkpoint_dir


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
