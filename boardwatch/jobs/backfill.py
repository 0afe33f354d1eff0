"""Idempotent backfill jobs that process the full stored history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.operators import buzz, free_agents
from boardwatch.operators.leaderboards import PLAYER_DAY_KEYS
from boardwatch.operators.rates import SNAPSHOT, counter_rates
from boardwatch.operators.snapshots import find_unchanged_snapshots
from boardwatch.operators.skew import lookup
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import materialize
from boardwatch.sources import schemas
from boardwatch.sources.ledger_csv import LEDGER_SCHEMA, CsvLedgerStore
from boardwatch.sources.tables import AppendTable, OverwriteTable


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = OverwriteTable(df.sparkSession, path, df.schema.simpleString())
    table.write(df)
    return table.read()


def rebuild_history(history: DataFrame, folder: str) -> DataFrame:
    """Deduplicate the history, drop unchanged snapshots and recompute rates.

    Write the date-partitioned ``history`` table and ``dropped_snapshots`` under ``folder``. Rates
    are computed after filtering, so a dropped poll lengthens the next interval.
    """
    dropped_snapshots = publish(
        find_unchanged_snapshots(history), f"{folder}/dropped_snapshots"
    )
    filtered_history = lookup(history, dropped_snapshots, SNAPSHOT, "left_anti")
    rates = counter_rates(filtered_history, carry=["team_position", "drops", "total"])
    path = f"{folder}/history"
    table = OverwriteTable(
        history.sparkSession, path, schemas.REBUILT_HISTORY, "fetch_date"
    )
    table.write(rates.withColumn("fetch_date", calendar_day()))
    return table.read()


def record_buzz_alerts(
    history: DataFrame, path: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Append new trend alerts from ``history`` to the ledger at ``path`` and return the ledger."""
    ledger = AppendTable(history.sparkSession, path, schemas.BUZZ_ALERTS)
    ledger.append_new(buzz.due_alerts(history, rule), PLAYER_DAY_KEYS)
    return ledger.read()


def record_unsent_alerts(
    buzz_today: DataFrame,
    as_of: datetime,
    path: str,
    earlier_ledger: DataFrame,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Append the unsent rows of ``buzz_today`` to the ledger at ``path`` and return the ledger."""
    ledger = AppendTable(buzz_today.sparkSession, path, schemas.BUZZ_LEDGER)
    sent_alerts = ledger.read().unionByName(earlier_ledger, allowMissingColumns=True)
    pending_alerts = buzz.get_pending_alerts(buzz_today, sent_alerts, as_of, rule)
    ledger.write(pending_alerts.withColumn("time_fetched", timestamp_literal(as_of)))
    return ledger.read()


def record_cooldown_alerts(
    listings: DataFrame, path: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return the free-agent alerts triggered by ``listings``.

    Write each league's latest alert to the ledger table at ``path`` so the poll job can resume.
    """
    polls = free_agents.collect_candidates_per_poll(listings, rule)
    alerts = materialize(free_agents.cooldown_alerts(polls, rule=rule))
    ledger = OverwriteTable(listings.sparkSession, path, LEDGER_SCHEMA)
    ledger.write(free_agents.build_last_alert_ledger(alerts))
    return alerts


def replace_due_ledgers(
    listings: DataFrame,
    ledger_store: CsvLedgerStore,
    rule: FreeAgentRule = FreeAgentRule(),
) -> None:
    """Overwrite each league's ledger with its latest poll's candidates if an alert is due."""
    statuses = free_agents.cooldown_status(listings, ledger_store.read(), rule)
    ledger_store.write(statuses.filter(F.col("alert_due")))


def append_to_outbox(messages: DataFrame, path: str) -> DataFrame:
    """Append messages with a new ``alert_id`` to the outbox at ``path`` and return the outbox."""
    outbox = AppendTable(messages.sparkSession, path, schemas.OUTBOX)
    outbox.append_new(messages, ["alert_id"])
    return outbox.read()
