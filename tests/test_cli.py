"""End-to-end tests for the command-line interface."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from boardwatch import BuzzRule
from boardwatch.cli import main
from boardwatch.jobs.incremental import LastObservations
from boardwatch.plans import buzz
from boardwatch.sources import inputs, tables
from tests.support import at, make_board_html, create_df, observations, collect_sorted


def test_report_accepts_as_of_and_threshold_options(spark, sample_dir, tmp_path):
    options = f"--data {sample_dir} --as-of 2024-01-14T20:00 --min-rate 2 --output {tmp_path}/out"
    main(["report", "buzz_today", *options.split()])
    expected_df = buzz.buzz_today(
        spark, sample_dir, datetime(2024, 1, 14, 20), BuzzRule(min_rate=2)
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/out"))
        == collect_sorted(expected_df)
        != []
    )


@pytest.mark.usefixtures("spark")
def test_sql_command_queries_registered_views(sample_dir, capsys):
    statement = (
        "SELECT count(*) > 0 AS found FROM buzz_today JOIN counter_rates USING (feed, player)"
        " JOIN history USING (feed, time_fetched, buzz_index)"
        " WHERE EXISTS (SELECT * FROM ledger)"
    )
    main(["sql", statement, "--data", sample_dir, "--as-of", "2024-01-15T23:59:59"])
    assert "true" in capsys.readouterr().out


def test_streaming_and_batch_pages_produce_alerts_and_reports(
    spark, sample_dir, tmp_path
):
    options = (
        f"--feeds {sample_dir}/feeds.parquet --tables {tmp_path}/trends --min-rate 20"
    )
    for page_id, source in enumerate(["page-stream", "pages"]):
        page = (
            page_id,
            "main",
            at(f"01-01 10:0{5 * page_id}:00"),
            make_board_html(100 * page_id),
        )
        create_df(spark, inputs.PAGE_SCHEMA, [page]).write.parquet(
            f"{tmp_path}/{source}"
        )
        main(f"trend-poll --{source} {tmp_path}/{source} {options}".split())
    outbox_df = spark.read.parquet(f"{tmp_path}/trends/outbox")
    assert collect_sorted(outbox_df, "subject", "time_fetched") == [
        ("Buzz Alert", at("01-01 10:05:00"))
    ]

    main(
        f"stream rates --history {tmp_path}/trends/history --tables {tmp_path}/live".split()
    )
    rates_df = spark.read.parquet(f"{tmp_path}/live/rates")
    assert collect_sorted(rates_df, "adds_per_minute") == [(None,), (20,)]

    main(
        f"report alert_ledger_audit --data {tmp_path} --output {tmp_path}/audit".split()
    )
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert collect_sorted(audit_df, "player", "status") == [("Ann Lee", "ok")]


def test_superseded_batches_are_listed_but_not_deleted(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 1)
    job = LastObservations(spark, str(tmp_path))
    for batch_id in range(3):
        job.apply(
            observations(spark, [("main", at("01-01 10:00"), 1, "Ann Lee", 5)]),
            batch_id,
        )
    main(f"stream last-observations --tables {tmp_path} --list-superseded".split())
    assert capsys.readouterr().out.split() == [f"{job.table.path}/batch=0"]
    assert job.table.batches() == [0, 1, 2]


@pytest.mark.parametrize("earlier", ["earlier-ledgers", "backfilled-ledger"])
def test_free_agent_job_resumes_from_existing_ledger(
    spark, sample_dir, tmp_path, earlier
):
    league_dir = Path(tmp_path, "pages", "league")
    league_dir.mkdir(parents=True)
    html = "<table><th>Player<tr><td>Ann Lee</table><table><th>%ROST<tr><td>25</table>"
    for day in (2, 3):
        (league_dir / f"{day}_2024-01-0{day}T070000.html").write_text(html)
    ledger_dir = tmp_path / "cooldown-ledger"
    if earlier == "earlier-ledgers":
        ledger_dir.mkdir()
        (ledger_dir / "league.csv").write_text(
            "name,%rost,time_fetched\nAnn L.,25,2024-01-01 07:00:00"
        )
    else:
        listing_rows = [("league", at("01-01 07:00"), 0, "Ann Lee", "FA", 50.0)]
        create_df(spark, inputs.LISTINGS.schema, listing_rows).write.parquet(
            f"{tmp_path}/listings.parquet"
        )
        main(f"report cooldown_alerts --data {tmp_path} --tables {tmp_path}".split())
    main(
        f"free-agent-poll --page-files {league_dir.parent} --{earlier} {ledger_dir} --min-share 25"
        f" --cooldown-days 2 --feeds {sample_dir}/feeds.parquet --tables {tmp_path}/job".split()
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/job/alerts")
    assert collect_sorted(alerts_df, "time_fetched", "reason") == [
        (at("01-03 07:00:00"), "expired")
    ]


@pytest.mark.parametrize(
    "name", ["buzz_outbox", "ledger_csv_overwrite", "page_rejects"]
)
def test_backfill_with_persisted_tables_is_idempotent(spark, messy_dir, tmp_path, name):
    options = f"--data {messy_dir} --tables {tmp_path}/tables"
    for run in ("first", "second"):
        main(f"report {name} {options} --output {tmp_path}/{run}".split())
    first, second = (
        collect_sorted(spark.read.parquet(f"{tmp_path}/{run}"))
        for run in ("first", "second")
    )
    assert first == second != []
    assert len(list(tmp_path.glob("tables/**/batch=*"))) > 1


@pytest.mark.usefixtures("spark")
def test_stateless_report_rejects_tables_option(sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(f"report top_daily_adds --data {sample_dir} --tables {tmp_path}".split())


def test_chained_streams_compute_rates_from_pages(spark, tmp_path):
    adds_by_time = {"10:00": 100, "10:05": 100, "10:10": 300}
    pages = [
        (page_id, "main", at(f"01-01 {time}"), make_board_html(adds))
        for page_id, (time, adds) in enumerate(adds_by_time.items())
    ]
    create_df(spark, inputs.PAGE_SCHEMA, pages).write.parquet(f"{tmp_path}/pages")
    options = f"--pages {tmp_path}/pages --history {tmp_path}/live/history --tables {tmp_path}/live"
    main(f"stream changed-snapshots rates {options}".split())
    rates_df = spark.read.parquet(f"{tmp_path}/live/rates")
    assert collect_sorted(rates_df, "adds_per_minute") == [(None,), (20,)]


def test_ledger_edit_or_reset_changes_cooldown_for_that_league(
    spark, sample_dir, tmp_path, capsys
):
    html = "<table><th>Player<tr><td>Ann Lee</table><table><th>%ROST<tr><td>50</table>"
    leagues = ["edited", "reset", "untouched"]
    tables_option = f"--tables {tmp_path}/job"

    def run_poll(day):
        time = at(f"01-0{day} 07:00")
        pages = [
            (page_id, feed, time, html) for page_id, feed in enumerate(leagues, 3 * day)
        ]
        create_df(spark, inputs.PAGE_SCHEMA, pages).write.parquet(
            f"{tmp_path}/pages", mode="append"
        )
        source_options = f"--pages {tmp_path}/pages --feeds {sample_dir}/feeds.parquet"
        main(f"free-agent-poll {source_options} {tables_option}".split())

    run_poll(1)
    main(f"ledger-file edited {tables_option}".split())
    ledger_path = Path(urlparse(capsys.readouterr().out.strip()).path)
    ledger_path.write_text(ledger_path.read_text().replace("2024-01-01", "2023-12-26"))
    main(f"reset-cooldown reset {tables_option}".split())
    run_poll(2)
    alerts_df = spark.read.parquet(f"{tmp_path}/job/alerts").filter("batch = 1")
    assert collect_sorted(alerts_df, "feed", "reason") == [
        ("edited", "expired"),
        ("reset", "first"),
    ]
    assert spark.read.parquet(f"{tmp_path}/job/outbox").count() == 5
