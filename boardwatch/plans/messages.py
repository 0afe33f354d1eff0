"""Queries that build the alert outbox and daily alert digests."""

from pyspark.sql import DataFrame, SparkSession

from boardwatch.jobs.backfill import append_to_outbox
from boardwatch.operators import buzz, free_agents, messages
from boardwatch.operators.messages import BUZZ_SUBJECT, FREE_AGENT_SUBJECT
from boardwatch.plans.buzz import BUZZ_ALERTS_SQL, due_alerts
from boardwatch.plans.free_agents import COOLDOWN_ALERTS_SQL, HIGHLY_ROSTERED_SQL
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import get_work_folder
from boardwatch.sources.inputs import FEEDS, LISTINGS


def _build_free_agent_alerts(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule
) -> DataFrame:
    polls = free_agents.collect_candidates_per_poll(
        LISTINGS.read(spark, data_dir), rule
    )
    return free_agents.cooldown_alerts(polls, rule=rule)


def _build_buzz_messages(
    spark: SparkSession, data_dir: str, rule: BuzzRule
) -> DataFrame:
    message_rows = buzz.to_message_rows(due_alerts(spark, data_dir, rule))
    return messages.buzz_messages(message_rows, FEEDS.read(spark, data_dir))


def _build_free_agent_messages(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule
) -> DataFrame:
    alerts = _build_free_agent_alerts(spark, data_dir, rule)
    return messages.free_agent_messages(alerts, FEEDS.read(spark, data_dir))


def _outbox_sql(payload_sql: str, subject: str) -> str:
    return f"""
    SELECT feed, time_fetched, sha256(concat_ws('|', '{subject}', time_fetched, feed)) AS alert_id,
           recipient, sender, '{subject}' AS subject, players, body
    FROM ({payload_sql}) LEFT JOIN feeds USING (feed)
    """


ALERT_PAYLOAD_SQL = f"""
SELECT feed, time_fetched, count(*) AS players,
       '{{' || string_agg(entry, ',' ORDER BY row_index) || '}}' AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, time_fetched
                                 ORDER BY adds DESC, adds_per_minute DESC, player) - 1 AS row_index,
           printf('"%d":{{"player":%s,"max_buzz_index":%d,"max_daily_adds":%d,"max_daily_apm":%s}}',
                  row_index, to_json(player)::TEXT, buzz_index, adds, adds_per_minute::TEXT
           ) AS entry
    FROM ({BUZZ_ALERTS_SQL})
)
GROUP BY ALL
"""


def alert_payload(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Build the JSON payload of each trend alert, with players keyed by row index."""
    return messages.build_buzz_payloads(
        buzz.to_message_rows(due_alerts(spark, data_dir, rule))
    )


BUZZ_OUTBOX_SQL = _outbox_sql(ALERT_PAYLOAD_SQL, BUZZ_SUBJECT)


def buzz_outbox(
    spark: SparkSession,
    data_dir: str,
    rule: BuzzRule = BuzzRule(),
    tables: str | None = None,
) -> DataFrame:
    """Append one addressed message to the outbox for each poll that triggers trend alerts."""
    outbox_path = get_work_folder(spark, "backfill-outbox", tables)
    return append_to_outbox(_build_buzz_messages(spark, data_dir, rule), outbox_path)


_FREE_AGENT_PAYLOAD_SQL = f"""
SELECT feed, time_fetched, len(names) AS players, coalesce(to_json(entries)::TEXT, '{{}}') AS body
FROM ({COOLDOWN_ALERTS_SQL}) LEFT JOIN (
    SELECT feed, time_fetched, map_from_entries(list((row_pos, {{
               'name': name, 'pct_rost': pct_rost,
               'time_fetched': strftime(time_fetched, '%Y-%m-%dT%H:%M:%S.%f')
           }}) ORDER BY row_pos)) AS entries
    FROM ({HIGHLY_ROSTERED_SQL}) GROUP BY feed, time_fetched
) USING (feed, time_fetched)
"""
FREE_AGENT_OUTBOX_SQL = _outbox_sql(_FREE_AGENT_PAYLOAD_SQL, FREE_AGENT_SUBJECT)


def free_agent_outbox(
    spark: SparkSession,
    data_dir: str,
    rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Append one addressed message to the outbox for each free-agent alert."""
    outbox_path = get_work_folder(spark, "backfill-outbox", tables)
    return append_to_outbox(
        _build_free_agent_messages(spark, data_dir, rule), outbox_path
    )


ALERT_OUTBOX_SQL = f"{BUZZ_OUTBOX_SQL} UNION ALL {FREE_AGENT_OUTBOX_SQL}"


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    buzz_rule: BuzzRule = BuzzRule(),
    free_agent_rule: FreeAgentRule = FreeAgentRule(),
    tables: str | None = None,
) -> DataFrame:
    """Append trend and free-agent messages to a single outbox."""
    trend_messages = _build_buzz_messages(spark, data_dir, buzz_rule)
    all_messages = trend_messages.unionByName(
        _build_free_agent_messages(spark, data_dir, free_agent_rule)
    )
    return append_to_outbox(
        all_messages, get_work_folder(spark, "backfill-outbox", tables)
    )


RECIPIENT_DAILY_DIGEST_SQL = f"""
SELECT recipient, time_fetched::DATE AS date,
       count(players) AS buzz_messages, count(names) AS free_agent_messages,
       count(DISTINCT feed) AS feed_count,
       list_sort(list_distinct(flatten(list(players)))) AS buzz_players,
       list_sort(list_distinct(flatten(list(names)))) AS free_agent_names
FROM (
    SELECT feed, time_fetched, list(player) AS players FROM ({BUZZ_ALERTS_SQL}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT feed, time_fetched, names FROM ({COOLDOWN_ALERTS_SQL})
) JOIN feeds USING (feed)
WHERE recipient IS NOT NULL GROUP BY ALL
"""


def recipient_daily_digest(
    spark: SparkSession,
    data_dir: str,
    buzz_rule: BuzzRule = BuzzRule(),
    free_agent_rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Aggregate trend and free-agent alerts across feeds into one digest per recipient and day."""
    return messages.build_daily_digests(
        due_alerts(spark, data_dir, buzz_rule),
        _build_free_agent_alerts(spark, data_dir, free_agent_rule),
        FEEDS.read(spark, data_dir),
    )
