"""Find highly rostered free agents and determine when to alert a league about them.

Alerts and ledgers identify a player only by a short name such as "Ann L.". The ledger schema is
described in ``sources.ledger_csv``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.names import abbreviate_name
from boardwatch.functions.times import has_min_age
from boardwatch.operators.cooldown import EXPIRED, FIRST, NEW, select_alerting_polls
from boardwatch.operators.sequences import get_last_per_key, get_latest_poll
from boardwatch.operators.skew import lookup
from boardwatch.rules import FreeAgentRule
from boardwatch.session import materialize

COOLING = "cooling"
POLL_KEYS = ("time_fetched", "feed")
LISTING_ROW_COLUMNS = ("feed", "time_fetched", "row_pos", "player")


def with_short_names(listings: DataFrame) -> DataFrame:
    """Add ``name``, which is null where the player's name cannot be abbreviated."""
    return listings.withColumn("name", abbreviate_name(F.col("player")))


def meets_share_threshold(rule: FreeAgentRule) -> Column:
    """Check the minimum roster share, excluding NaN, which Spark orders above any number."""
    return (F.col("pct_rost") >= rule.min_share) & ~F.isnan("pct_rost")


def is_candidate(rule: FreeAgentRule) -> Column:
    """Check whether a row meets the roster share threshold and has a short name."""
    return meets_share_threshold(rule) & F.col("name").isNotNull()


def highly_rostered(
    listings: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return the distinct listing rows that are alert candidates."""
    candidates = with_short_names(listings).filter(is_candidate(rule))
    return candidates.select(*LISTING_ROW_COLUMNS, "name", "pct_rost").distinct()


def malformed_rows(listings: DataFrame) -> DataFrame:
    """Return the distinct listing rows that can never alert because they have no short name."""
    reason = F.when(F.col("player").isNull(), "no_player").otherwise("no_second_word")
    malformed = with_short_names(listings).filter(F.col("name").isNull())
    return malformed.select(
        *LISTING_ROW_COLUMNS, "pct_rost", reason.alias("reason")
    ).distinct()


def collect_candidates_per_poll(
    listings: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return one row per poll, with a possibly empty ``candidates`` array in page order."""
    candidate = F.when(is_candidate(rule), F.struct("row_pos", "name", "pct_rost"))
    return (
        with_short_names(listings)
        .groupBy(*POLL_KEYS)
        .agg(F.sort_array(F.collect_set(candidate)).alias("candidates"))
    )


def with_ledger_status(
    candidates: DataFrame, ledger: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Add each candidate's ``sent_at`` time and ``status`` (new, expired or cooling)."""
    sent_times = ledger.groupBy("feed", "name").agg(
        F.min("time_fetched").alias("sent_at")
    )
    status = (
        F.when(F.col("sent_at").isNull(), NEW)
        .when(has_min_age("sent_at", "time_fetched", rule.cooldown), EXPIRED)
        .otherwise(COOLING)
    )
    return candidates.join(sent_times, ["feed", "name"], "left").withColumn(
        "status", status
    )


def get_alert_reasons(statuses: DataFrame) -> DataFrame:
    """Aggregate candidate statuses into one alert ``reason`` per poll, or null if none is due."""
    status = F.col("status")
    reason = F.when(F.bool_or(status == NEW), NEW).when(
        F.bool_or(status == EXPIRED), EXPIRED
    )
    return statuses.groupBy("feed", "time_fetched").agg(reason.alias("reason"))


def cooldown_status(
    listings: DataFrame, ledger: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Return the candidates in each league's latest poll, checked against its ledger."""
    statuses = with_ledger_status(
        highly_rostered(get_latest_poll(listings), rule), ledger, rule
    )
    is_alert_due = F.bool_or(F.col("status") != COOLING).over(
        Window.partitionBy(*POLL_KEYS)
    )
    return statuses.withColumn("alert_due", is_alert_due)


def cooldown_alerts(
    polls: DataFrame,
    ledger: DataFrame | None = None,
    rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Return the ``collect_candidates_per_poll`` rows that alert, with ``reason`` and ``names``.

    The cooldown applies to the whole poll: if any candidate is new or expired, all are sent and
    replace the ledger. A league without a ledger alerts at its first poll, even with no candidates.
    """
    polls_with_names = polls.withColumn("names", F.col("candidates.name"))
    if ledger is None:
        return select_alerting_polls(
            polls_with_names.withColumn("reason", F.lit(FIRST)), ["feed"], rule.cooldown
        )
    return select_alerting_polls(
        _with_alert_reason(ledger, polls_with_names, rule), ["feed"], rule.cooldown
    )


def _with_alert_reason(
    ledger: DataFrame, polls: DataFrame, rule: FreeAgentRule
) -> DataFrame:
    """Add the ``reason`` each poll would alert. A ledger holds one alert, so it fits in one row."""
    entry = F.when(
        F.col("name").isNotNull(), F.struct("name", F.col("time_fetched").alias("at"))
    )
    ledgers = ledger.groupBy("feed").agg(F.collect_set(entry).alias("sent"))
    expired_entries = F.filter(
        "sent",
        lambda sent_entry: has_min_age(sent_entry["at"], "time_fetched", rule.cooldown),
    )
    reason = (
        F.when(F.col("sent").isNull(), FIRST)
        .when(F.size(F.array_except("names", "sent.name")) > 0, NEW)
        .when(F.arrays_overlap("names", expired_entries["name"]), EXPIRED)
    )
    return (
        lookup(polls, ledgers, ["feed"], "left")
        .withColumn("reason", reason)
        .drop("sent")
    )


def build_last_alert_ledger(alerts: DataFrame) -> DataFrame:
    """Build each league's ledger from its latest alert in ``alerts``."""
    latest_alerts = get_last_per_key(
        alerts.select(*POLL_KEYS, "candidates"), ["feed"], ["time_fetched"]
    )
    entries = latest_alerts.select(*POLL_KEYS, F.inline_outer("candidates"))
    return entries.select("feed", "name", "pct_rost", "time_fetched")


def player_cooldown_alerts(
    listings: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Compute alerts with a per-name cooldown, so that no name is sent twice within it."""
    observations = (
        with_short_names(listings)
        .filter(is_candidate(rule))
        .groupBy("feed", "name", "time_fetched")
        .agg(F.max("pct_rost").alias("pct_rost"))
        .withColumns({"names": F.array("name"), "reason": F.lit(FIRST)})
    )
    # A name has at most one alert per cooldown, so these window partitions stay small.
    alert_no = F.row_number().over(
        Window.partitionBy("feed", "name").orderBy("time_fetched")
    )
    return select_alerting_polls(observations, ["name", "feed"], rule.cooldown).select(
        "feed",
        "name",
        "time_fetched",
        "pct_rost",
        alert_no.cast("long").alias("alert_no"),
    )


def abbreviation_collisions(
    listings: DataFrame, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """Find short names that map to several players in a league, who therefore share a cooldown."""
    collisions = materialize(
        listings.groupBy("feed", "player")
        .agg(F.bool_or(meets_share_threshold(rule)).alias("high"))
        .transform(with_short_names)
        .filter(F.col("name").isNotNull())
        .groupBy("name", "feed")
        .agg(
            F.sort_array(F.collect_list("player")).alias("players"),
            F.count_if("high").alias("candidate_players"),
        )
        .filter(F.size("players") > 1)
    )
    colliding_players = collisions.select(
        "feed", "name", F.posexplode("players").alias("member", "player")
    )
    shared_poll_counts = (
        lookup(listings, colliding_players, ["feed", "player"])
        .groupBy("feed", "name", "time_fetched")
        .agg((F.min("member") < F.max("member")).alias("shared"))
        .groupBy("name", "feed")
        .agg(F.count_if("shared").alias("shared_polls"))
    )
    return collisions.join(shared_poll_counts, ["feed", "name"])
