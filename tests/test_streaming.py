"""Test streams across micro-batches with crashes, duplicates, late data and out-of-sync inputs."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from boardwatch import BuzzRule
from boardwatch.plans import streams
from boardwatch.plans.buzz import BUZZ_ALERTS_SQL
from boardwatch.plans.rates import COUNTER_RATES_SQL
from boardwatch.sources import inputs
from boardwatch.streaming import history, leagues, trends
from boardwatch.streaming.wiring import StreamConfig
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    create_df,
    observations,
    run_sql,
    stopping_before,
    collect_sorted,
)


@pytest.fixture
def wiring(spark, tmp_path):
    feeds = [("main", "trend"), ("league", "league", "main")]
    create_df(spark, inputs.FEEDS.schema, feeds).write.parquet(f"{tmp_path}/feeds")
    input_paths = {
        name: f"{tmp_path}/{name}" for name in ("history", "listings", "feeds")
    }
    return StreamConfig(spark, f"{tmp_path}/tables", **input_paths)


def write_observations(config, *rows, feed="main"):
    """Append (time, adds) observations for a single player to the history source."""
    records = [(feed, at(time), 1, "Ann Lee", adds) for time, adds in rows]
    observations(config.spark, records).coalesce(1).write.parquet(
        config.history, mode="append"
    )


def write_player_listings(config, *times, player="Ann Lee"):
    rows = [("league", at(time), 0, player, "FA", 50.0) for time in times]
    create_df(config.spark, inputs.LISTINGS.schema, rows).write.parquet(
        config.listings, mode="append"
    )


def catch_up(config, *stream_names):
    for name in stream_names:
        config.stream(name).catch_up()


def wait_for_batch(query, batch_id):
    while not any(
        progress.batchId == batch_id and progress.numInputRows
        for progress in query.recentProgress
    ):
        query.processAllAvailable()


def test_running_stream_computes_rates_for_late_rows(spark, wiring):
    query = wiring.stream("rates").start(every="100 milliseconds")
    try:
        write_observations(wiring, ("01-01 10:00:00", 100))
        wait_for_batch(query, 0)
        write_observations(
            wiring,
            ("01-01 09:00:00", 7),
            ("01-01 10:00:00", 100),
            ("03-01 10:00:00", 964),
        )
        wait_for_batch(query, 1)
    finally:
        query.stop()
    job = history.RatesJob(spark, wiring.folder)
    assert collect_sorted(job.current(), "adds", "prev_adds") == [
        (7, None),
        (100, 7),
        (964, 100),
    ]
    changes = [(7, "insert"), (100, "update"), (964, "insert")]
    assert collect_sorted(job.log.read_batch(1), "adds", "action") == changes


def test_out_of_order_batches_match_full_history_results(spark, messy_dir, wiring):
    history_df = inputs.HISTORY.read(spark, messy_dir)
    rates_job = wiring.job("rates")
    statements = {
        "due-alerts": BUZZ_ALERTS_SQL,
        "episodes": streams.BUZZ_EPISODES_SQL,
        "daily-rate-leaders": streams.CLOSED_DAY_RATE_LEADERS_SQL,
        "silences": streams.FEED_SILENCES_SQL,
    }
    # Snapshots and days are split across batches, and the last batch redelivers some rows.
    bucket = F.pmod(F.hash("time_fetched", F.col("buzz_index") > 2), 5)
    for batch_id, buckets in enumerate([(0, 1), (2,), (1, 3, 4)]):
        batch_df = history_df.filter(bucket.isin(*buckets))
        rates_job.apply(batch_df, batch_id)
        for name in statements:
            input_df = (
                batch_df if name == "silences" else rates_job.log.read_batch(batch_id)
            )
            wiring.job(name).apply(input_df, batch_id)
    results = {sql: wiring.job(name).table.read() for name, sql in statements.items()}
    for sql, result in (results | {COUNTER_RATES_SQL: rates_job.current()}).items():
        expected = run_sql(messy_dir, sql)
        assert_rows_equal(result.select(expected.columns), expected.fetchall())


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_max_files_does_not_affect_rates_or_alerts(wiring, max_files):
    for batch_id, minutes in enumerate([(10, 5, 0), (20, 15)]):
        batch_config = replace(wiring, history=f"{wiring.history}/batch={batch_id}")
        for minute in minutes:
            write_observations(batch_config, (f"01-01 10:{minute:02}", 10 * minute**2))
    catch_up(replace(wiring, max_files=max_files), "rates", "buzz-alerts")
    rates = collect_sorted(
        wiring.job("rates").log.read(), F.minute("time_fetched"), "adds_per_minute"
    )
    assert rates == [(0, None), (5, 50), (10, 150), (15, 250), (20, 350)]
    assert collect_sorted(wiring.job("buzz-alerts").outbox.read(), "time_fetched") == [
        (at("01-01 10:05"),)
    ]


def test_correction_retracts_alert_without_resending(spark, wiring):
    rates_job = wiring.job("rates")
    alerts_job = wiring.job("due-alerts")
    batches = [
        {"10:00": (1, 0), "10:10": (1, 100)},
        {"10:05": (11, 99)},
        {"10:15": (1, 200)},
    ]
    for batch_id, (batch, expected) in enumerate(zip(batches, [[(10,)], [], [(15,)]])):
        rows = [
            ("main", at(f"01-01 {time}"), rank, "Ann", adds)
            for time, (rank, adds) in batch.items()
        ]
        rates_job.apply(observations(spark, rows), batch_id)
        alerts_job.apply(rates_job.log.read_batch(batch_id), batch_id)
        assert (
            collect_sorted(alerts_job.table.read(), F.minute("time_fetched"))
            == expected
        )
    assert collect_sorted(alerts_job.ledger.read(), F.minute("time_fetched")) == [(10,)]


def test_collated_name_variants_share_series_and_alert_once(spark, wiring):
    wiring = replace(wiring, buzz_rule=BuzzRule(collated=True))
    rates_job = wiring.job("rates")
    alerts_job = wiring.job("buzz-alerts")
    for batch_id, name in enumerate(["jose", "José", "JOSE"]):
        row = ("main", at(f"01-01 10:0{batch_id}"), 1, name, 50 * batch_id)
        rates_job.apply(observations(spark, [row]), batch_id)
        alerts_job.apply(rates_job.log.read_batch(batch_id), batch_id)
    assert collect_sorted(alerts_job.ledger.read(), "player", "adds_per_minute") == [
        ("José", 50)
    ]


def test_each_row_is_classified_as_late_or_on_time(spark, wiring):
    def make_history(*rows):
        times = ([at(f"01-01 {time}") for time in row] for row in rows)
        records = [
            ("main", fetched_at, 1, None, None, 0, 0, 0, stored_at)
            for fetched_at, stored_at in times
        ]
        return create_df(spark, inputs.HISTORY.schema, records)

    job = wiring.job("late-rows")
    job.apply(make_history(("10:00", "11:00"), ("10:30", "11:00")), 0)
    job.apply(
        make_history(("10:15", "12:00"), ("10:15", "12:00"), ("10:45", "12:00")), 1
    )
    assert collect_sorted(job.on_time.read(), F.minute("time_fetched")) == [
        (0,),
        (30,),
        (45,),
    ]
    assert collect_sorted(
        job.late.read(), F.minute("time_fetched"), F.minute("newest_seen")
    ) == [(15, 30)]


def test_crash_between_ledger_and_outbox_writes_does_not_duplicate_messages(
    spark, wiring
):
    job = trends.BuzzAlertsJob(spark, wiring.folder, feeds=None)
    write_observations(wiring, ("01-01 10:00:00", 0), ("01-01 10:05:00", 500))
    with stopping_before(job.outbox):
        catch_up(wiring, "rates", "buzz-alerts")
    write_observations(
        wiring, ("01-01 10:10:00", 999), ("01-02 10:00:00", 0), ("01-02 10:05:00", 500)
    )
    catch_up(wiring, "rates", "buzz-alerts")
    expected = [(at("01-01 10:05:00"),), (at("01-02 10:05:00"),)]
    for table in (job.ledger, job.outbox):
        assert collect_sorted(table.read(), "time_fetched") == expected


def test_cooldown_persists_across_crash_and_duplicate_file(spark, wiring):
    job = leagues.CooldownAlertsJob(spark, wiring.folder, feeds=None)
    write_player_listings(wiring, "01-01 07:00:00", player="Bo Roy")
    write_player_listings(wiring, "01-02 07:00:00")
    with stopping_before(job.ledger):
        catch_up(wiring, "cooldown-alerts")
    write_player_listings(wiring, "01-01 07:00:00", player="Bo Roy")
    write_player_listings(wiring, "01-03 07:00:00", "01-09 07:00:00")
    write_player_listings(wiring, "01-10 07:00:00", player="Solo")
    catch_up(wiring, "cooldown-alerts")
    alerts = collect_sorted(job.alerts.read(), F.day("time_fetched"), "reason")
    assert alerts == [(1, "first"), (2, "new"), (9, "expired")]
    assert job.outbox.read().count() == 3
    assert collect_sorted(job.quarantine.read(), "player") == [("Solo",)]


def test_daily_window_closes_exactly_one_hour_after_midnight(spark, wiring):
    leaders = trends.DailyRateLeadersJob(spark, wiring.folder).table
    write_observations(
        wiring, ("01-01 23:00:00", 0), ("01-01 23:59:00", 59), ("01-02 00:59:59", 0)
    )
    catch_up(wiring, "rates", "daily-rate-leaders")
    assert leaders.read().isEmpty()
    write_observations(wiring, ("01-02 01:00:00", None), feed="other")
    catch_up(wiring, "rates", "daily-rate-leaders")
    assert collect_sorted(
        leaders.read(), F.day("date"), "daily_max_adds_per_minute"
    ) == [(1, 1)]


def test_outage_is_recorded_before_feed_resumes(spark, wiring):
    outages = history.FeedOutagesJob(spark, wiring.folder).table
    write_observations(wiring, ("01-01 00:00:00", 1))
    write_observations(
        wiring, ("01-01 00:00:01", 1), ("01-01 12:00:01", 1), feed="other"
    )
    catch_up(wiring, "silences")
    assert collect_sorted(outages.read(), "feed", "resumed_at") == [("main", None)]
    write_observations(wiring, ("01-01 13:00:00", 1))
    catch_up(wiring, "silences")
    assert collect_sorted(outages.read(), "feed", "resumed_at") == [
        ("main", at("01-01 13:00:00"))
    ]


def test_still_available_handles_early_late_and_duplicate_listings(spark, wiring):
    write_player_listings(
        wiring, "01-01 10:04:59", "01-01 10:05:00", "01-01 22:05:00", "01-01 22:05:01"
    )
    catch_up(wiring, "still-available")
    write_player_listings(wiring, "02-01 00:00:00")
    catch_up(wiring, "still-available")
    write_observations(wiring, ("01-01 10:00:00", 0), ("01-01 10:05:00", 500))
    catch_up(wiring, "rates", "buzz-alerts", "still-available")
    write_player_listings(wiring, "01-01 10:05:00", "01-01 12:00:00")
    catch_up(wiring, "still-available")
    matches = collect_sorted(wiring.job("still-available").table.read(), "time_fetched")
    assert matches == [(at(f"01-01 {time}"),) for time in ("10:05", "12:00", "22:05")]


def test_late_snapshot_does_not_create_false_outage(spark, wiring):
    job = wiring.job("silences")
    hourly_times = [
        datetime(2024, 1, day, hour) for day in (1, 2) for hour in range(24)
    ]
    for batch_id, times in enumerate([hourly_times, [at("01-01 02:30")]]):
        job.apply(
            observations(spark, [("main", time, 1, "Ann", 1) for time in times]),
            batch_id,
        )
    assert job.table.read().isEmpty()


def test_daily_rate_leaders_support_pre_epoch_dates(spark, wiring):
    times = [
        datetime(1969, 7, 20, 10),
        datetime(1969, 7, 20, 11),
        datetime(1969, 7, 21, 1),
    ]
    rates_job = wiring.job("rates")
    leaders_job = wiring.job("daily-rate-leaders")
    rows = [("main", time, 1, "Ann", 60 * time.hour) for time in times]
    rates_job.apply(observations(spark, rows), 0)
    leaders_job.apply(rates_job.log.read_batch(0), 0)
    assert collect_sorted(leaders_job.table.read()) == [
        ("main", date(1969, 7, 20), "Ann", 1, 1)
    ]


def test_retrying_already_written_batch_is_idempotent(spark, wiring):
    stream = wiring.stream("daily-rate-leaders")

    def write_then_crash(batch_df, batch_id):
        stream.apply(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    write_observations(wiring, ("01-01 23:00:00", 0), ("01-01 23:59:00", 59))
    catch_up(wiring, "rates")
    with pytest.raises(Exception, match="stopped on purpose"):
        replace(stream, apply=write_then_crash).catch_up()
    write_observations(wiring, ("01-02 01:00:00", 0))
    catch_up(wiring, "rates", "daily-rate-leaders")
    leaders = trends.DailyRateLeadersJob(spark, wiring.folder).table
    assert collect_sorted(
        leaders.read(), F.day("date"), "daily_max_adds_per_minute"
    ) == [(1, 1)]


def test_stream_error_names_missing_input(wiring):
    with pytest.raises(ValueError, match="listings"):
        replace(wiring, listings=None).stream("cooldown-alerts")
