"""Build outbox messages from alerts. Delivery is handled by downstream consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.operators.buzz import PEAK_COLUMNS

BUZZ_SUBJECT = "Buzz Alert"
FREE_AGENT_SUBJECT = "Free Agent Alert"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _build_payload_columns(entries: Column) -> list[Column]:
    """Build the ``players`` count and JSON ``body`` from an array of (row number, row) entries."""
    return [
        F.size(entries).cast("long").alias("players"),
        F.to_json(F.map_from_entries(entries), _JSON_OPTIONS).alias("body"),
    ]


def build_buzz_payloads(message_rows: DataFrame) -> DataFrame:
    """Build one payload per trend alert, with players keyed by ``row_index``."""
    entries = F.sort_array(
        F.collect_list(F.struct("row_index", F.struct("player", *PEAK_COLUMNS)))
    )
    return message_rows.groupBy("feed", "time_fetched").agg(
        *_build_payload_columns(entries)
    )


def build_free_agent_payloads(alerts: DataFrame) -> DataFrame:
    """Build one payload per free-agent alert, with candidates keyed by their position on the page."""

    def build_entry(candidate: Column) -> Column:
        fields = (candidate[name].alias(name) for name in ("name", "pct_rost"))
        return F.struct(candidate["row_pos"], F.struct(*fields, "time_fetched"))

    return alerts.select(
        "feed",
        "time_fetched",
        *_build_payload_columns(F.transform("candidates", build_entry))
    )


def _with_message_metadata(
    payloads: DataFrame, feeds: DataFrame, subject: str
) -> DataFrame:
    """Add the subject, a deterministic ``alert_id`` and addresses (null for unregistered feeds)."""
    alert_key = F.concat_ws(
        "|", F.lit(subject), F.col("time_fetched").cast("string"), "feed"
    )
    return payloads.join(
        feeds.select("feed", "recipient", "sender"), "feed", "left"
    ).select(
        "feed",
        "time_fetched",
        F.sha2(alert_key, 256).alias("alert_id"),
        "recipient",
        "sender",
        F.lit(subject).alias("subject"),
        "players",
        "body",
    )


def buzz_messages(message_rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build one outbox row per feed and poll from the numbered alert rows."""
    return _with_message_metadata(
        build_buzz_payloads(message_rows), feeds, BUZZ_SUBJECT
    )


def free_agent_messages(alerts: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build one outbox row per row of ``cooldown_alerts``."""
    return _with_message_metadata(
        build_free_agent_payloads(alerts), feeds, FREE_AGENT_SUBJECT
    )


def build_daily_digests(
    buzz_alerts: DataFrame, free_agent_alerts: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Summarize messages per recipient and day across all of the recipient's feeds."""
    message_key = F.struct("feed", "time_fetched")
    buzz_rows = buzz_alerts.select(
        "feed", "date", message_key.alias("buzz_message"), "player"
    )
    free_agent_rows = free_agent_alerts.select(
        "feed",
        calendar_day().alias("date"),
        message_key.alias("free_agent_message"),
        F.explode_outer("names").alias("name"),
    )
    return (
        buzz_rows.unionByName(free_agent_rows, allowMissingColumns=True)
        .join(feeds.select("feed", "recipient").dropna(), "feed")
        .groupBy("recipient", "date")
        .agg(
            F.count_distinct("buzz_message").alias("buzz_messages"),
            F.count_distinct("free_agent_message").alias("free_agent_messages"),
            F.count_distinct("feed").alias("feed_count"),
            F.sort_array(F.collect_set("player")).alias("buzz_players"),
            F.sort_array(F.collect_set("name")).alias("free_agent_names"),
        )
    )
