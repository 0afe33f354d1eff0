"""Test that jobs produce the same tables after crashes, restarts, incremental loads and reruns."""

import json

import pytest
from pyspark.sql import functions as F

from boardwatch.functions.times import timestamp_literal
from boardwatch.jobs import backfill, incremental, ingest
from boardwatch.jobs.free_agent_poll import FreeAgentPollJob, ListingsJob
from boardwatch.jobs.late_pages import recover_late_pages
from boardwatch.jobs.retention import Retention
from boardwatch.jobs.trend_poll import HistoryJob, TrendPollJob
from boardwatch.operators import buzz, messages
from boardwatch.plans import leaderboards, maintenance, rates
from boardwatch.plans.pages import DEFAULT_LAYOUT_OVERRIDES
from boardwatch.sources import inputs
from boardwatch.sources.ledger_csv import filter_player_entries
from boardwatch.streaming.replay import split_into_loads
from tests import brute_force as slow
from tests.support import (
    assert_rows_equal,
    at,
    make_board_html,
    create_df,
    observations,
    read_records,
    run_sql,
    stopping_before,
    collect_sorted,
)


def filter_fetched_before(df, cutoff):
    return df.filter(F.col("time_fetched") < timestamp_literal(at(cutoff)))


def test_trend_job_recovers_from_crash_and_is_idempotent(spark, messy_dir, tmp_path):
    tables = (inputs.TREND_PAGES, inputs.HISTORY, inputs.BUZZ_LEDGER)
    pages, history, ledger = (table.read(spark, messy_dir) for table in tables)
    feeds = inputs.FEEDS.read(spark, messy_dir)
    job = TrendPollJob(
        spark, str(tmp_path), feeds, earlier_history=history, earlier_ledger=ledger
    )

    with stopping_before(job.outbox):
        job.run(filter_fetched_before(pages, "01-17 12:00:00"))
    with pytest.raises(ValueError, match="interrupted"):
        job.run(pages.limit(0))
    job.run(pages)
    job.run(pages)

    appended, alerts = slow.simulate_trend_job(
        *(read_records(messy_dir, table) for table in tables)
    )
    assert job.page_log.batches() == [0, 1]
    assert_rows_equal(job.ledger.read(), alerts)
    columns = ("feed", "time_fetched", "buzz_index", "adds")
    assert_rows_equal(
        job.history.read().select(*columns),
        [[row[c] for c in columns] for row in appended],
    )
    outbox_alerts = [
        (feed, time, int(index), entry["player"])
        for feed, time, body in collect_sorted(
            job.outbox.read(), "feed", "time_fetched", "body"
        )
        for index, entry in json.loads(body).items()
    ]
    assert sorted(outbox_alerts) == sorted(alert[:4] for alert in alerts)


def test_each_page_has_one_outcome_across_batches(spark, tmp_path):
    def make_page(page_id, time, adds):
        return page_id, "f", at(f"01-01 {time}"), adds and make_board_html(adds)

    job = HistoryJob(spark, str(tmp_path))
    for pages in (
        [
            make_page(1, "10:00:00.4", 9),
            make_page(2, "09:59:59.5", 5),
            make_page(3, "10:05:00", 5),
        ],
        [
            make_page(4, "10:05:00.2", 6),
            make_page(5, "10:10:00", None),
            make_page(6, "10:10:00.1", 7),
        ],
    ):
        job.run(create_df(spark, inputs.PAGE_SCHEMA, pages))
    outcomes = ["same_time", "accepted", "unchanged", "late", "no_html", "accepted"]
    assert collect_sorted(job.page_log.read(), "page_id", "outcome") == list(
        enumerate(outcomes, 1)
    )
    assert collect_sorted(job.history.read(), "adds") == [(5,), (7,)]
    quarantined = collect_sorted(
        job.quarantine.read(), "page_id", "reason", F.col("html").isNotNull()
    )
    assert quarantined == [
        (1, "same_time", True),
        (4, "late", True),
        (5, "no_html", False),
    ]


def test_run_does_not_read_batches_from_previous_days(spark, messy_dir, tmp_path):
    def make_pages(day):
        rows = [
            (2 * day + n, "f", at(f"01-0{day} 10:0{n}"), make_board_html(99 * n))
            for n in (0, 1)
        ]
        return create_df(spark, inputs.PAGE_SCHEMA, rows)

    job = TrendPollJob(spark, str(tmp_path), inputs.FEEDS.read(spark, messy_dir))
    job.run(make_pages(1))
    # Add deliberately corrupt files so that any run that reads them fails.
    for table in ("page_log", "history", "ledger", "outbox"):
        [output_dir] = {
            path.parent for path in tmp_path.glob(f"{table}/batch=0/**/*.parquet")
        }
        (output_dir / "damaged.parquet").write_text("not a Parquet file")
    job.run(make_pages(2))
    job.run(make_pages(2))
    assert job.page_log.batches() == [0, 1]
    assert collect_sorted(job.ledger.read_batch(1), "time_fetched") == [
        (at("01-02 10:01"),)
    ]


def test_poll_rewrites_only_its_feed_and_rerun_does_not_read_html(
    spark, messy_dir, tmp_path
):
    history = observations(
        spark, [(feed, at("01-01 10:00"), 1, "Ann Lee", 0) for feed in "fg"]
    )
    feeds = inputs.FEEDS.read(spark, messy_dir)
    job = TrendPollJob(spark, str(tmp_path), feeds, earlier_history=history)
    pages = create_df(
        spark, inputs.PAGE_SCHEMA, [(1, "f", at("01-01 10:05"), make_board_html(99))]
    )
    job.run(pages)
    job.run(
        pages.checkpoint().withColumn(
            "html", F.raise_error("html was read").cast("string")
        )
    )
    assert collect_sorted(job.context.read_batch(0), "feed", "adds") == [
        ("f", 0),
        ("f", 99),
    ]
    assert job.context.read().count() == 3 and job.page_log.batches() == [0]


def test_job_rejects_output_directory_of_different_job_type(spark, tmp_path):
    empty_df = create_df(spark, inputs.PAGE_SCHEMA, [])
    HistoryJob(spark, str(tmp_path)).run(empty_df)
    with pytest.raises(ValueError, match="another kind of job"):
        ListingsJob(spark, str(tmp_path)).run(empty_df)


def test_late_page_recovery_fills_only_gaps_and_is_idempotent(spark, tmp_path):
    stored_adds = {"10:00": 5, "10:30": 8, "11:00": 9}
    history = observations(
        spark, [("f", at(f"01-01 {t}"), 1, "A", n) for t, n in stored_adds.items()]
    )
    fetched_adds = {
        "09:00:00": 1,
        "10:05:00": 5,
        "10:10:00": 6,
        "10:10:00.4": 7,
        "10:15:00": 6,
        "10:20:00": None,
        "10:29:59.5": 2,
        "10:40:00": 6,
        "11:05:00": 3,
    }
    pages = [
        (page_id, "f", at(f"01-01 {time}"), adds and make_board_html(adds))
        for page_id, (time, adds) in enumerate(fetched_adds.items())
    ]
    pages = create_df(
        spark, inputs.PAGE_SCHEMA, [*pages, *pages, (99, "new", *pages[0][2:])]
    )
    expected = [(at("01-01 09:00"), 1), (at("01-01 10:10"), 6), (at("01-01 10:40"), 6)]
    for _ in range(2):
        recovered = recover_late_pages(pages, history, str(tmp_path))
        assert collect_sorted(recovered, "time_fetched", "adds") == expected


def test_free_agent_job_recovers_from_crash_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    pages = inputs.LISTING_PAGES.read(spark, messy_dir)
    job = FreeAgentPollJob(spark, str(tmp_path), inputs.FEEDS.read(spark, messy_dir))

    job.run(filter_fetched_before(pages, "01-25 00:00:00"))
    with stopping_before(job.manifest):
        job.run(pages)
    job.run(pages)
    job.run(pages)

    alerts = slow.simulate_free_agent_job(
        read_records(messy_dir, inputs.LISTING_PAGES), {}
    )
    columns = ("feed", "time_fetched", "page_id", "reason", "names")
    assert_rows_equal(job.alerts.read().select(*columns), alerts)
    expected_outbox = [(feed, time, len(names)) for feed, time, *_, names in alerts]
    assert_rows_equal(
        job.outbox.read().select("feed", "time_fetched", "players"), expected_outbox
    )
    latest_alerts = {feed: (time, names) for feed, time, *_, names in alerts}
    entries = [
        (feed, name, time)
        for feed, (time, names) in latest_alerts.items()
        for name in names
    ]
    assert_rows_equal(
        filter_player_entries(job.ledgers.read()).drop("pct_rost"), entries
    )
    assert set(collect_sorted(job.row_quarantine.read(), "reason")) == {
        ("no_player",),
        ("no_second_word",),
    }


def test_ingestion_quarantines_invalid_pages_once_and_keeps_valid_pages(
    spark, messy_dir, tmp_path
):
    pages = inputs.TREND_PAGES.read(spark, messy_dir)
    quarantine = ingest.Quarantine(spark, str(tmp_path))
    ingest.ingest_trend_pages(pages, quarantine)
    valid_ids = (
        ingest.ingest_trend_pages(pages, quarantine).select("page_id").distinct()
    )
    quarantined_ids = quarantine.pages.read().select("page_id")
    assert_rows_equal(
        valid_ids.union(quarantined_ids), set(collect_sorted(pages, "page_id"))
    )


@pytest.mark.parametrize(
    "kind, sql",
    [
        (incremental.LastObservations, maintenance.LAST_OBSERVATION_UPSERT_SQL),
        (incremental.DailySummaries, maintenance.DAILY_PEAKS_MERGE_SQL),
        (incremental.DailyLeaders, leaderboards.TOP_DAILY_ADDS_SQL),
        (incremental.RepairedRates, rates.COUNTER_RATES_SQL),
    ],
    ids=["last", "summaries", "leaders", "rates"],
)
def test_incremental_job_handles_out_of_order_interrupted_and_duplicate_loads(
    spark, messy_dir, tmp_path, kind, sql
):
    older, newer = split_into_loads(
        inputs.HISTORY.read(spark, messy_dir), "time_stored", loads=2
    )
    job = kind(spark, str(tmp_path))
    job.apply(newer, 0)
    with stopping_before(job.table):
        job.apply(older, 1)
    job.apply(older, 1)
    job.apply(newer, 2)

    expected = run_sql(messy_dir, sql)
    assert_rows_equal(job.table.read().select(*expected.columns), expected.fetchall())
    if kind is incremental.RepairedRates:
        assert job.changes.read_batch(2).isEmpty()


def test_rebuild_history_is_idempotent(spark, messy_dir, tmp_path):
    rebuilt = backfill.rebuild_history(
        inputs.HISTORY.read(spark, messy_dir), str(tmp_path)
    )
    assert collect_sorted(
        backfill.rebuild_history(rebuilt, str(tmp_path))
    ) == collect_sorted(rebuilt)
    assert list(tmp_path.glob("history/batch=1/fetch_date=2024-01-01/*.parquet"))


def test_second_backfill_appends_only_new_rows(spark, messy_dir, tmp_path):
    history = inputs.HISTORY.read(spark, messy_dir)
    feeds = inputs.FEEDS.read(spark, messy_dir)
    for input_df in (filter_fetched_before(history, "01-05 12:00:00"), history):
        alerts = backfill.record_buzz_alerts(input_df, f"{tmp_path}/ledger")
        due_messages = messages.buzz_messages(buzz.to_message_rows(alerts), feeds)
        outbox = backfill.append_to_outbox(due_messages, f"{tmp_path}/outbox")
    assert collect_sorted(alerts) == collect_sorted(
        backfill.record_buzz_alerts(history, f"{tmp_path}/fresh")
    )
    assert collect_sorted(outbox) == collect_sorted(due_messages)
    assert len(set(collect_sorted(outbox, "alert_id"))) == outbox.count()


def test_record_unsent_alerts_is_idempotent(spark, messy_dir, tmp_path):
    today = buzz.buzz_today(inputs.HISTORY.read(spark, messy_dir), rates.AS_OF)
    empty_ledger = inputs.BUZZ_LEDGER.read(spark, str(tmp_path))
    for _ in range(2):
        ledger = backfill.record_unsent_alerts(
            today, rates.AS_OF, str(tmp_path), empty_ledger
        )
    assert collect_sorted(ledger, *today.columns) == collect_sorted(today) != []


def test_incremental_retention_with_crash_matches_single_run(
    spark, messy_dir, tmp_path
):
    history = inputs.HISTORY.read(spark, messy_dir)
    retention = Retention(spark, str(tmp_path))
    retention.run(
        split_into_loads(history, "time_stored", loads=2)[1], at("01-05 12:00")
    )
    with stopping_before(retention.live):
        retention.run(history, at("01-07 00:00"))
    for _ in range(2):
        retention.run(history, maintenance.RETENTION_CUTOFF)
    assert_rows_equal(
        retention.read(),
        run_sql(messy_dir, maintenance.HISTORY_RETENTION_SQL).fetchall(),
    )
    assert retention.archive.read_batch(3).isEmpty()


def test_replay_recovers_changed_layouts_once_and_keeps_other_pages_quarantined(
    spark, tmp_path
):
    def make_listing_html(header, share):
        return f"<table><th>Player<tr><td>Bo Roy</table><table><th>{header}<tr><td>{share}</table>"

    def make_pages(*html_docs):
        pages = [
            (n, "f", at("01-01 10:00:00.6"), html) for n, html in enumerate(html_docs)
        ]
        return create_df(spark, inputs.PAGE_SCHEMA, pages)

    renamed = make_board_html(5).replace("Adds", "ADDED")
    restyled = "<table><th>Player</table>" + renamed.replace("Tst-table", "new")
    quarantine = ingest.Quarantine(spark, str(tmp_path))
    ingest.ingest_trend_pages(
        make_pages(renamed, restyled, "<p>error", make_board_html(1)), quarantine
    )
    listings = make_pages(
        make_listing_html("%OWN", 30),
        make_listing_html("%own", 29.9),
        make_listing_html("%", 50),
    )
    ingest.ingest_listing_pages(listings, quarantine)
    with stopping_before(quarantine.released):
        quarantine.replay(DEFAULT_LAYOUT_OVERRIDES)
    for _ in range(2):
        quarantine.replay(DEFAULT_LAYOUT_OVERRIDES)

    exact_time = at("01-01 10:00:00.6")
    rounded_time = at("01-01 10:00:01")
    columns = "kind page_id time_fetched recovered position name adds pct_rost".split()
    assert collect_sorted(quarantine.replay_report(), *columns) == [
        ("listing", 0, exact_time, True, 0, "Bo R.", None, 30),
        ("listing", 1, exact_time, True, None, None, None, None),
        ("listing", 2, exact_time, False, None, None, None, None),
        ("trend", 0, rounded_time, True, 1, "Ann Lee", 5, None),
        ("trend", 1, rounded_time, True, 1, "Ann Lee", 5, None),
        ("trend", 2, exact_time, False, None, None, None, None),
    ]
    still_quarantined = [
        ("missing_column", make_listing_html("%", 50)),
        ("no_table", "<p>error"),
    ]
    assert (
        collect_sorted(quarantine.held_pages(), "reason", "html") == still_quarantined
    )
