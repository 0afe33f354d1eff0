"""Queries for trending players and their alerts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.jobs import backfill
from boardwatch.operators import alert_review, buzz, co_buzz
from boardwatch.operators.leaderboards import PLAYER_DAY_KEYS
from boardwatch.plans.leaderboards import DAILY_RANK_SQL
from boardwatch.plans.rates import AS_OF, COUNTER_RATES_SQL, history_rates
from boardwatch.rules import BuzzRule
from boardwatch.session import materialize, get_work_folder
from boardwatch.sources.inputs import BUZZ_LEDGER, HISTORY

# Default alert check time: 18:00 on the report date.
CHECKED_AT = AS_OF.replace(hour=18, minute=0, second=0)

BUZZING_ROWS_SQL = f"""
SELECT feed, time_fetched, buzz_index, player, adds, adds_per_minute
FROM ({COUNTER_RATES_SQL}) WHERE buzz_index <= 10 AND adds_per_minute >= 10
"""
_PEAKS_SQL = """
max(buzz_index) AS max_buzz_index, max(adds) AS max_daily_adds,
max(adds_per_minute) AS max_daily_apm
"""


def _candidates_sql(as_of: datetime) -> str:
    return f"{BUZZING_ROWS_SQL} AND time_fetched BETWEEN '{as_of.date()}' AND '{as_of}'"


def _today_sql(as_of: datetime) -> str:
    return f"SELECT feed, player, {_PEAKS_SQL} FROM ({_candidates_sql(as_of)}) GROUP BY ALL"


def due_alerts(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Compute the expected trend alerts from the stored history without recording them."""
    return buzz.due_alerts(HISTORY.read(spark, data_dir), rule)


BUZZ_CANDIDATES_SQL = _candidates_sql(AS_OF)


def buzz_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return today's observations that meet the rank and add rate thresholds."""
    return buzz.get_buzz_candidates(HISTORY.read(spark, data_dir), as_of, rule)


BUZZ_TODAY_SQL = _today_sql(AS_OF)


def buzz_today(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return today's trending players per feed, sorted by adds descending.

    Also registers the ``buzz_today`` temp view.
    """
    today_df = buzz.buzz_today(HISTORY.read(spark, data_dir), as_of, rule)
    today_df.createOrReplaceTempView("buzz_today")
    return today_df.orderBy("feed", *buzz.report_sort_order())


BUZZ_TODAY_COLLATED_SQL = f"""
WITH folded AS (SELECT * REPLACE (lower(strip_accents(player)) AS player) FROM trend_snapshots)
SELECT feed, min(spelling) AS player, {_PEAKS_SQL}
FROM ({BUZZ_CANDIDATES_SQL.replace("trend_snapshots", "folded")}) buzzing
JOIN (SELECT feed, time_fetched, buzz_index, player AS spelling FROM trend_snapshots)
    USING (feed, time_fetched, buzz_index)
GROUP BY feed, buzzing.player
"""


def buzz_today_collated(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return today's trending players using case- and accent-insensitive name matching."""
    today_df = buzz.buzz_today(
        HISTORY.read(spark, data_dir), as_of, replace(rule, collated=True)
    )
    return today_df.orderBy("feed", *buzz.report_sort_order())


BUZZ_SUMMARY_SQL = f"""
SELECT feed, time_fetched::DATE AS date, player, {_PEAKS_SQL} FROM ({BUZZING_ROWS_SQL}) GROUP BY ALL
"""


def buzz_summary(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Return the end-of-day ``buzz_today`` result for every day in the history."""
    buzzing_df = history_rates(spark, data_dir).filter(buzz.is_buzzing(rule))
    return buzz.summarize_buzz(
        buzzing_df.withColumn("date", calendar_day()), PLAYER_DAY_KEYS
    )


def buzz_report(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Return ``buzz_summary`` sorted by feed, then by date and adds descending."""
    # A global sort evaluates its input twice, first to sample it. Materialize the summary so
    # that rates over the full history are computed only once.
    summary_df = materialize(buzz_summary(spark, data_dir, rule))
    return summary_df.orderBy("feed", F.desc("date"), *buzz.report_sort_order())


NOT_ALERTED_TODAY_SQL = f"""
SELECT feed,
       row_number() OVER (PARTITION BY feed ORDER BY max_daily_adds DESC, max_daily_apm DESC,
                          player NULLS FIRST) - 1 AS row_index,
       * EXCLUDE (feed)
FROM ({_today_sql(CHECKED_AT)}) today
WHERE NOT EXISTS (
    SELECT 1 FROM buzz_ledger sent
    WHERE sent.feed = today.feed AND coalesce(sent.player = today.player, true)
      AND sent.time_fetched BETWEEN '{CHECKED_AT.date()}' AND '{CHECKED_AT}'
)
"""


def not_alerted_today(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CHECKED_AT,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return today's trending players not yet in the ledger. A missing ledger counts as empty."""
    today_df = buzz.buzz_today(HISTORY.read(spark, data_dir), as_of, rule)
    return buzz.get_pending_alerts(
        today_df, BUZZ_LEDGER.read(spark, data_dir), as_of, rule
    )


LEDGER_APPEND_SQL = f"""
SELECT feed, TIMESTAMP '{CHECKED_AT}' AS time_fetched, * EXCLUDE (feed)
FROM ({NOT_ALERTED_TODAY_SQL})
"""


def ledger_append(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CHECKED_AT,
    rule: BuzzRule = BuzzRule(),
    tables: str | None = None,
) -> DataFrame:
    """Record the ``not_alerted_today`` rows as sent at ``as_of`` and read them back."""
    today_df = buzz.buzz_today(HISTORY.read(spark, data_dir), as_of, rule)
    path = get_work_folder(spark, "buzz-ledger", tables)
    return backfill.record_unsent_alerts(
        today_df, as_of, path, BUZZ_LEDGER.read(spark, data_dir), rule
    )


BUZZ_ALERTS_SQL = f"""
SELECT feed, time_fetched::DATE AS date, player, time_fetched, buzz_index, adds, adds_per_minute
FROM ({BUZZING_ROWS_SQL}) WHERE player IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, date, player ORDER BY time_fetched) = 1
"""


def buzz_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: BuzzRule = BuzzRule(),
    tables: str | None = None,
) -> DataFrame:
    """Backfill a trend alert ledger with each player's first qualifying poll per feed and day."""
    path = get_work_folder(spark, "buzz-alerts", tables)
    return backfill.record_buzz_alerts(HISTORY.read(spark, data_dir), path, rule)


ALERT_LEDGER_AUDIT_SQL = f"""
SELECT feed, date, player, due.time_fetched AS due_time, coalesce(times, 0) AS sends, first_sent,
       CASE WHEN due_time IS NULL THEN 'unfounded' WHEN sends = 0 THEN 'missed'
            WHEN sends > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM ({BUZZ_ALERTS_SQL}) due FULL JOIN (
    SELECT feed, time_fetched::DATE AS date, player,
           count(DISTINCT time_fetched) AS times, min(time_fetched) AS first_sent
    FROM buzz_ledger GROUP BY ALL
) USING (feed, date, player)
"""


def alert_ledger_audit(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Reconcile sent and expected trend alerts, marking each missed, unfounded, repeated or ok."""
    ledger_df = BUZZ_LEDGER.read(spark, data_dir)
    return alert_review.audit_ledger(due_alerts(spark, data_dir, rule), ledger_df)


ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH trials AS (
    SELECT *, unnest([5, 10, 25])::BIGINT AS max_rank
    FROM (SELECT DISTINCT feed, unnest([5, 10, 25, 50])::BIGINT AS min_rate FROM trend_snapshots)
), firsts AS (
    SELECT t.*, r.time_fetched::DATE AS date, r.player, min(r.time_fetched) AS first_time
    FROM trials t LEFT JOIN (SELECT * FROM ({COUNTER_RATES_SQL}) WHERE player IS NOT NULL) r
      ON r.feed = t.feed AND r.buzz_index <= t.max_rank AND r.adds_per_minute >= t.min_rate
    GROUP BY ALL
)
SELECT feed, min_rate, max_rank, count(first_time) AS alerts, count(DISTINCT date) AS alert_days,
       count(DISTINCT first_time) AS messages
FROM firsts GROUP BY ALL
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and messages each feed would have sent under twelve threshold pairs."""
    polled_feeds_df = HISTORY.read(spark, data_dir).select("feed")
    return alert_review.sweep_alert_thresholds(
        history_rates(spark, data_dir), polled_feeds_df
    )


ALERT_FOLLOW_THROUGH_SQL = f"""
WITH days AS ({DAILY_RANK_SQL})
SELECT a.feed, a.date, a.player, a.time_fetched AS alert_time, a.adds AS alert_adds,
       (SELECT max(s.adds) FROM trend_snapshots s
        WHERE s.feed = a.feed AND s.player = a.player AND s.time_fetched::DATE = a.date
          AND s.time_fetched >= a.time_fetched) - a.adds AS adds_after,
       today.daily_rank, tomorrow.max_adds AS next_day_adds
FROM ({BUZZ_ALERTS_SQL}) a JOIN days today USING (feed, date, player)
LEFT JOIN days tomorrow
  ON tomorrow.feed = a.feed AND tomorrow.player = a.player AND tomorrow.date = a.date + 1
"""


def alert_follow_through(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Evaluate each trend alert by subsequent adds, end-of-day rank and next-day adds."""
    return alert_review.get_alert_outcomes(history_rates(spark, data_dir), rule)


BUZZ_SPREAD_SQL = f"""
SELECT date, player, count(*) AS feed_count, first(feed ORDER BY time_fetched, feed) AS first_feed,
       began AS first_time, quantile_disc(time_fetched, 0.5) AS half_time,
       max(time_fetched) AS last_time,
       count(*) FILTER (time_fetched <= began + INTERVAL 1 HOUR) AS feeds_first_hour
FROM (
    SELECT *, min(time_fetched) OVER (PARTITION BY date, player) AS began FROM ({BUZZ_ALERTS_SQL})
)
GROUP BY date, player, began
"""


def buzz_spread(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Return the first feed to alert per player and day, and when the other feeds followed."""
    return alert_review.buzz_spread(due_alerts(spark, data_dir, rule))


CO_BUZZ_GROUPS_SQL = f"""
WITH RECURSIVE occasions AS (
    SELECT player, feed, date, count(*) OVER (PARTITION BY player) AS size FROM ({BUZZ_ALERTS_SQL})
), linked AS (
    SELECT a.player AS a, b.player AS b
    FROM occasions a JOIN occasions b USING (feed, date) WHERE a.player <> b.player
    GROUP BY a.player, b.player, a.size, b.size
    HAVING count(*) >= 2 AND 4 * count(*) >= a.size + b.size - count(*)
), reachable AS (
    SELECT player, player AS member FROM occasions
    UNION SELECT player, b FROM reachable JOIN linked ON a = member
)
SELECT player, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE a = player) AS links
FROM reachable GROUP BY player
"""


def co_buzz_groups(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Group players who often trend together, so an alert for one can suggest the others."""
    return co_buzz.find_co_buzz_groups(due_alerts(spark, data_dir, rule))
