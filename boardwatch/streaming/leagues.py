"""Streaming jobs for listing rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.operators import free_agents
from boardwatch.operators.leagues import rename_alert_columns, with_trend_feed
from boardwatch.operators.messages import free_agent_messages
from boardwatch.operators.skew import prefilter_by_keys, lookup
from boardwatch.rules import FreeAgentRule
from boardwatch.sources import schemas
from boardwatch.sources.ledger_csv import LEDGER_SCHEMA
from boardwatch.sources.tables import (
    AppendTable,
    UpsertTable,
    TimeIndexedTable,
    first_day,
    write_all,
)


class CooldownAlertsJob:
    """Write free-agent alerts to ``alerts`` and ``outbox``, rate-limited by the cooldown.

    ``ledger`` holds each league's last alert. Only polls newer than it can trigger an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        rule: FreeAgentRule = FreeAgentRule(),
    ) -> None:
        self.feeds, self.rule = feeds, rule
        self.alerts = AppendTable(
            spark, f"{folder}/cooldown_alerts", schemas.COOLDOWN_ALERTS
        )
        self.outbox = AppendTable(spark, f"{folder}/free_agent_outbox", schemas.OUTBOX)
        self.quarantine = AppendTable(
            spark, f"{folder}/malformed_rows", schemas.ROW_QUARANTINE
        )
        self.ledger = UpsertTable(
            spark, f"{folder}/last_alerts", LEDGER_SCHEMA, ["feed"]
        )

    def apply(self, listings: DataFrame, batch: int) -> None:
        """Generate alerts for the batch's polls, resuming each league's cooldown from the ledger."""
        ledger = self.ledger.read_for(listings, before=batch)
        last_sent = ledger.groupBy("feed").agg(F.max("time_fetched").alias("sent_at"))
        batch_polls = free_agents.collect_candidates_per_poll(listings, self.rule)
        eligible_polls = (
            lookup(batch_polls, last_sent, ["feed"], "left")
            .filter(
                F.col("sent_at").isNull() | (F.col("time_fetched") > F.col("sent_at"))
            )
            .drop("sent_at")
        )
        self.alerts.write(
            free_agents.cooldown_alerts(eligible_polls, ledger, self.rule), batch
        )

        new_alerts = self.alerts.read_batch(batch)
        outputs = {
            self.outbox: free_agent_messages(new_alerts, self.feeds),
            self.ledger: free_agents.build_last_alert_ledger(new_alerts),
            self.quarantine: free_agents.malformed_rows(listings),
        }
        write_all(batch, outputs)


def union_listings_and_alerts(listings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union both streams as input for ``StillAvailableJob``. Alert rows have a null ``row_pos``."""
    return listings.unionByName(alerts, allowMissingColumns=True)


class StillAvailableJob:
    """Append to ``table`` the listings that show a player as available soon after a buzz alert.

    Both sides of the join are persisted and matched by date, so either stream may run ahead or
    arrive late. Duplicate deliveries produce only one match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        within: timedelta = timedelta(hours=12),
    ) -> None:
        self.feeds, self.within = feeds, within
        self.table = TimeIndexedTable(
            spark, f"{folder}/still_available", schemas.STILL_AVAILABLE
        )
        self.listings = TimeIndexedTable(
            spark, f"{folder}/seen_listings", schemas.SEEN_LISTINGS
        )
        self.alerts = TimeIndexedTable(
            spark, f"{folder}/seen_alerts", schemas.BUZZ_ALERTS
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Join new listings to all alerts, and new alerts to previously stored listings."""
        player_rows = batch_df.dropna(subset="player")
        is_alert = F.isnull("row_pos")
        outputs = {
            self.listings: player_rows.filter(~is_alert),
            self.alerts: player_rows.filter(is_alert),
        }
        write_all(batch, outputs)
        new_listings = self.listings.read_batch(batch)
        new_alerts = self.alerts.read_batch(batch)
        lookback_start = (first_day(new_listings) or date.max) - timedelta(
            days=self.within.days + 1
        )
        old_listings = self.listings.read_since(
            first_day(new_alerts) or date.max, before=batch
        )
        old_alerts = self.alerts.read_since(lookback_start, before=batch)
        matches = self._matches(
            _union_with_flag("new_listing", new_listings, old_listings),
            _union_with_flag(
                "new_alert",
                rename_alert_columns(new_alerts),
                rename_alert_columns(old_alerts),
            ),
        )
        self.table.append_new(
            matches, ["feed", "time_fetched", "row_pos", "alert_time"], batch
        )

    def _matches(self, listings: DataFrame, alerts: DataFrame) -> DataFrame:
        """Join listings to alert windows, prefiltering since few players have an alert that day."""
        window_start = F.col("alert_time")
        window_end = F.col("alert_time") + self.within
        window_dates = F.explode(
            F.sequence(calendar_day(window_start), calendar_day(window_end))
        )
        keyed_listings = with_trend_feed(listings, self.feeds).withColumn(
            "date", calendar_day()
        )
        keyed_alerts = alerts.withColumn("date", window_dates)
        join_keys = ["trend_feed", "player", "date"]
        pairs = lookup(
            prefilter_by_keys(keyed_listings, keyed_alerts, join_keys),
            keyed_alerts,
            join_keys,
        )
        pairs_in_window = pairs.filter(
            F.col("time_fetched").between(window_start, window_end)
        )
        return (
            pairs_in_window.filter("new_listing OR new_alert")
            .select(self.table.schema.names)
            .distinct()
        )


def _union_with_flag(flag_col: str, new: DataFrame, old: DataFrame) -> DataFrame:
    return new.withColumn(flag_col, F.lit(True)).unionByName(
        old.withColumn(flag_col, F.lit(False))
    )
