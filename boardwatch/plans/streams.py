"""Run the streaming jobs over a replay of the stored tables. Each query returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.jobs.incremental import DailyLeaders
from boardwatch.jobs.trend_poll import HistoryJob
from boardwatch.operators.rates import OBSERVATION, ROW_KEY
from boardwatch.operators.skew import lookup
from boardwatch.plans.buzz import BUZZ_ALERTS_SQL, BUZZING_ROWS_SQL
from boardwatch.plans.leaderboards import DAILY_RATE_LEADERS_SQL
from boardwatch.plans.rates import COUNTER_RATES_SQL
from boardwatch.plans.snapshots import numbered_polls_sql
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import get_work_folder
from boardwatch.sources.inputs import FEEDS, HISTORY, LISTINGS, TREND_PAGES
from boardwatch.streaming import history, leagues, trends
from boardwatch.streaming.replay import Replay
from boardwatch.streaming.runner import read_table_stream


def _create_replay(spark: SparkSession) -> Replay:
    return Replay(get_work_folder(spark, "replay"))


def _add_rates_job(
    spark: SparkSession, data_dir: str, replay: Replay
) -> history.RatesJob:
    job = history.RatesJob(spark, replay.folder)
    replay.add(
        replay.source(HISTORY.read(spark, data_dir).select(*OBSERVATION)), job.apply
    )
    return job


def _add_buzz_alerts_job(
    spark: SparkSession, data_dir: str, replay: Replay, rule: BuzzRule
) -> trends.BuzzAlertsJob:
    job = trends.BuzzAlertsJob(spark, replay.folder, FEEDS.read(spark, data_dir), rule)
    replay.add(
        read_table_stream(_add_rates_job(spark, data_dir, replay).log), job.apply
    )
    return job


def stream_changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trend pages as they arrive, appending only changed snapshots to a new history."""
    replay = _create_replay(spark)
    job = HistoryJob(spark, replay.folder)
    replay.add(replay.source(TREND_PAGES.read(spark, data_dir)), job.apply)
    replay.run()
    return job.history.read().drop("time_stored", "fetch_date")


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the add delta and adds per minute for each incoming observation."""
    replay = _create_replay(spark)
    job = _add_rates_job(spark, data_dir, replay)
    replay.run()
    return job.current().drop("action", "old_adds_per_minute", "spelling", "load")


REPAIRED_ALERTS_SQL = f"""
SELECT feed, time_fetched, buzz_index, rates.player, rates.adds, prev_adds, prev_time_fetched,
       rates.adds_per_minute, date IS NOT NULL AS alert
FROM ({COUNTER_RATES_SQL}) rates
LEFT JOIN ({BUZZ_ALERTS_SQL}) USING (feed, time_fetched, buzz_index)
"""


def stream_alert_repair(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Update rates and due alerts as rows arrive, including arbitrarily late rows.

    Return each rate with a flag indicating whether it triggers an alert.
    """
    replay = _create_replay(spark)
    rates_job = history.RatesJob(spark, replay.folder, rule.collated)
    alerts_job = trends.DueAlertsJob(spark, replay.folder, rule)
    observations = HISTORY.read(spark, data_dir).select(*OBSERVATION, "time_stored")
    replay.add(replay.source(observations, "time_stored"), rates_job.apply)
    replay.add(read_table_stream(rates_job.log), alerts_job.apply)
    replay.run()
    alerts = alerts_job.table.read().select(*ROW_KEY, "date")
    return lookup(rates_job.current(), alerts, ROW_KEY, "left").select(
        *OBSERVATION,
        "prev_adds",
        "prev_time_fetched",
        "adds_per_minute",
        F.isnotnull("date").alias("alert"),
    )


def stream_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each feed's daily top ten by adds, including late-arriving rows."""
    replay = _create_replay(spark)
    job = DailyLeaders(spark, replay.folder)
    observations = HISTORY.read(spark, data_dir).select(*OBSERVATION, "time_stored")
    replay.add(replay.source(observations, "time_stored"), job.apply)
    replay.run()
    return job.table.read()


CLOSED_DAY_RATE_LEADERS_SQL = f"""
SELECT * FROM ({DAILY_RATE_LEADERS_SQL})
WHERE daily_max_adds_per_minute IS NOT NULL
  AND date + INTERVAL 25 HOURS <= (SELECT max(time_fetched) FROM trend_snapshots)
"""


def stream_daily_rate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's top ten by peak rate once the daily window has closed."""
    replay = _create_replay(spark)
    job = trends.DailyRateLeadersJob(spark, replay.folder)
    replay.add(
        read_table_stream(_add_rates_job(spark, data_dir, replay).log), job.apply
    )
    replay.run()
    return job.table.read()


def stream_buzz_alerts(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Emit one alert per buzzing player, feed and day as snapshots arrive."""
    replay = _create_replay(spark)
    job = _add_buzz_alerts_job(spark, data_dir, replay, rule)
    replay.run()
    return job.ledger.read()


BUZZ_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(time_fetched - INTERVAL 150 MINUTES > lag(time_fetched) OVER (
                  PARTITION BY feed, player ORDER BY time_fetched), true) AS starts
    FROM ({BUZZING_ROWS_SQL}) WHERE player IS NOT NULL
)
SELECT feed, player, min(time_fetched) AS first_time, max(time_fetched) AS last_time,
       count(*) AS observations, max(adds_per_minute) AS peak_apm
FROM (
    SELECT *, count_if(starts) OVER (PARTITION BY feed, player ORDER BY time_fetched) AS episode
    FROM marked
)
GROUP BY feed, player, episode
"""


def stream_buzz_episodes(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Sessionize each player's incoming buzzing rows into episodes, including open episodes."""
    replay = _create_replay(spark)
    job = trends.EpisodesJob(spark, replay.folder, rule)
    replay.add(
        read_table_stream(_add_rates_job(spark, data_dir, replay).log), job.apply
    )
    replay.run()
    return job.table.read().drop("date")


def stream_cooldown_alerts(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Send free-agent alerts as listings arrive, suppressing repeats during the cooldown."""
    replay = _create_replay(spark)
    job = leagues.CooldownAlertsJob(
        spark, replay.folder, FEEDS.read(spark, data_dir), rule
    )
    replay.add(replay.source(LISTINGS.read(spark, data_dir)), job.apply)
    replay.run()
    return job.alerts.read().drop("candidates")


STILL_AVAILABLE_SQL = f"""
SELECT DISTINCT l.feed, l.time_fetched, l.row_pos, a.time_fetched AS alert_time, l.player,
       l.pct_rost, a.adds_per_minute
FROM listings l JOIN feeds f USING (feed)
JOIN ({BUZZ_ALERTS_SQL}) a ON a.feed = f.trend_feed AND a.player = l.player
WHERE l.time_fetched BETWEEN a.time_fetched AND a.time_fetched + INTERVAL 12 HOURS
"""


def stream_still_available(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Join the trend alert and listing streams to find recently alerted players still available."""
    replay = _create_replay(spark)
    job = leagues.StillAvailableJob(spark, replay.folder, FEEDS.read(spark, data_dir))
    alerts = read_table_stream(
        _add_buzz_alerts_job(spark, data_dir, replay, rule).ledger
    )
    listings = replay.source(
        LISTINGS.read(spark, data_dir).select(job.listings.schema.names)
    )
    replay.add(leagues.union_listings_and_alerts(listings, alerts), job.apply)
    replay.run()
    return job.table.read()


LATE_ROWS_SQL = """
SELECT feed, time_fetched, buzz_index, player, adds, time_stored,
       max(time_fetched) OVER (PARTITION BY feed, player ORDER BY epoch_us(time_stored)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM (SELECT DISTINCT * FROM trend_snapshots)
QUALIFY newest_seen > time_fetched
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each player's out-of-order rows to a late-rows table for reprocessing."""
    replay = _create_replay(spark)
    job = history.LateRowsJob(spark, replay.folder)
    replay.add(replay.source(HISTORY.read(spark, data_dir), "time_stored"), job.apply)
    replay.run()
    return job.late.read().select(*OBSERVATION, "time_stored", "newest_seen")


FEED_SILENCES_SQL = f"""
SELECT feed, time_fetched AS last_poll, next_poll AS resumed_at
FROM ({numbered_polls_sql("trend_snapshots")})
QUALIFY coalesce(next_poll, max(time_fetched) OVER ()) > time_fetched + INTERVAL 12 HOURS
"""


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages as event time advances, and report when each feed resumes."""
    replay = _create_replay(spark)
    job = history.FeedOutagesJob(spark, replay.folder)
    polls = HISTORY.read(spark, data_dir).select("feed", "time_fetched")
    replay.add(replay.source(polls), job.apply)
    replay.run()
    return job.table.read().drop("date")
