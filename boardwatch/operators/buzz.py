"""Detect fast-rising players and determine which of them still need an alert."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, day_start, timestamp_literal
from boardwatch.operators.rates import (
    OBSERVATION,
    SERIES,
    counter_rates,
    with_player_match_key,
    compute_rates_since,
    get_observations_with_lookback,
)
from boardwatch.operators.skew import lookup
from boardwatch.rules import BuzzRule

# Maps each peak metric reported in an alert to the source column it is the maximum of.
PEAK_COLUMNS = {
    "max_buzz_index": "buzz_index",
    "max_daily_adds": "adds",
    "max_daily_apm": "adds_per_minute",
}


def is_buzzing(rule: BuzzRule) -> Column:
    """Check whether a rate row meets ``rule``. Rank is the page position, not the order by adds."""
    return (F.col("buzz_index") <= rule.max_rank) & (
        F.col("adds_per_minute") >= rule.min_rate
    )


def get_buzz_candidates(
    history: DataFrame, as_of: datetime, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Return the buzzing observations from the start of ``as_of``'s day up to ``as_of``."""
    return restore_player_names(_get_buzzing_rows_today(history, as_of, rule)).select(
        *OBSERVATION, "adds_per_minute"
    )


def _get_buzzing_rows_today(
    history: DataFrame, as_of: datetime, rule: BuzzRule
) -> DataFrame:
    history_as_of = history.filter(F.col("time_fetched") <= timestamp_literal(as_of))
    return compute_rates_since(
        history_as_of, as_of.date(), rule.max_rank, rule.collated
    ).filter(is_buzzing(rule))


def restore_player_names(df: DataFrame) -> DataFrame:
    """Restore the original player spelling, reversing ``rates.with_player_match_key``."""
    return df.withColumn("player", F.col("spelling")).drop("spelling")


def summarize_buzz(
    buzzing_rows: DataFrame, keys: Sequence[str] = ("feed", "player")
) -> DataFrame:
    """Compute three independent maxima per player. The largest ``buzz_index`` is the worst rank."""
    return buzzing_rows.groupBy(*keys).agg(*_peak_aggregates())


def _peak_aggregates() -> list[Column]:
    return [
        F.max(source_col).alias(peak_col)
        for peak_col, source_col in PEAK_COLUMNS.items()
    ]


def _summarize_with_spelling(buzzing_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return buzzing_rows.groupBy(*keys).agg(
        *_peak_aggregates(), F.min("spelling").alias("spelling")
    )


def buzz_today(
    history: DataFrame, as_of: datetime, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Return one row per feed and player that has buzzed so far on ``as_of``'s day.

    If a player's buzzing rows have several spellings, the one that sorts first is used.
    """
    return restore_player_names(
        _summarize_with_spelling(
            _get_buzzing_rows_today(history, as_of, rule), ["feed", "player"]
        )
    )


def report_sort_order() -> list[Column]:
    """Return the sort order for players in a report or message, most added first."""
    return [F.desc("max_daily_adds"), F.desc("max_daily_apm"), F.asc("player")]


def _with_row_index(alerts: DataFrame, message_keys: Sequence[str]) -> DataFrame:
    row_index = (
        F.row_number().over(
            Window.partitionBy(*message_keys).orderBy(*report_sort_order())
        )
        - 1
    )
    return alerts.select(
        *message_keys,
        row_index.cast("long").alias("row_index"),
        "player",
        *PEAK_COLUMNS
    )


def exclude_ledger_matches(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop candidates already in their feed's ledger for that day, as of their fetch time.

    Nulls follow SQL NOT IN semantics, since a null player could be anyone: a null player in the
    ledger excludes every candidate, and any ledger entry excludes a candidate with a null player.
    """
    sent_alerts = ledger.select(
        "feed",
        calendar_day().alias("date"),
        "player",
        F.col("time_fetched").alias("sent"),
    )
    first_sent_per_player = sent_alerts.groupBy("feed", "date", "player").agg(
        F.min("sent").alias("own_send")
    )
    first_sent_per_day = sent_alerts.groupBy("feed", "date").agg(
        F.min("sent").alias("any_send"),
        F.min(F.when(F.col("player").isNull(), F.col("sent"))).alias("nameless_send"),
    )
    blocked_from = F.when(F.col("player").isNull(), F.col("any_send")).otherwise(
        F.least("own_send", "nameless_send")
    )
    return (
        candidates.withColumn("date", calendar_day())
        .join(first_sent_per_player, ["feed", "date", "player"], "left")
        .join(first_sent_per_day, ["feed", "date"], "left")
        .filter(blocked_from.isNull() | (blocked_from > F.col("time_fetched")))
        .select(*candidates.columns)
    )


def get_pending_alerts(
    daily_buzz: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return the ``buzz_today`` rows that still need an alert, indexed in message order."""
    day_ledger = ledger.filter(
        F.col("time_fetched").between(
            timestamp_literal(as_of.date()), timestamp_literal(as_of)
        )
    )
    candidates = daily_buzz.withColumn("time_fetched", timestamp_literal(as_of))
    pending = exclude_ledger_matches(
        with_player_match_key(candidates, rule.collated),
        with_player_match_key(day_ledger, rule.collated),
    )
    return _with_row_index(restore_player_names(pending), ["feed"])


def truncate_ledger_to_day(ledger: DataFrame) -> DataFrame:
    """Truncate ledger timestamps to the start of their day, for retrospective checks."""
    return ledger.withColumn("time_fetched", day_start("time_fetched"))


def buzz_alerts(
    rates: DataFrame, rule: BuzzRule = BuzzRule(), carry: Sequence[str] = ()
) -> DataFrame:
    """Derive alerts from rates: the first buzzing row per feed, non-null player and day."""
    first_row = F.min(
        F.struct("time_fetched", "buzz_index", "adds", "adds_per_minute", *carry)
    )
    return (
        rates.filter(F.col("player").isNotNull() & is_buzzing(rule))
        .groupBy(*SERIES, calendar_day().alias("date"))
        .agg(first_row.alias("first"))
        .select("feed", "date", "player", "first.*")
    )


def due_alerts(history: DataFrame, rule: BuzzRule = BuzzRule()) -> DataFrame:
    """Compute ``buzz_alerts`` over a full history, matching players according to ``rule``."""
    if not rule.collated:
        return buzz_alerts(counter_rates(history), rule)
    rates = counter_rates(
        with_player_match_key(history, collated=True), carry=["spelling"]
    )
    return restore_player_names(buzz_alerts(rates, rule, carry=["spelling"]))


def to_message_rows(alerts: DataFrame) -> DataFrame:
    """Convert ``buzz_alerts`` rows to the message schema, indexed in message order."""
    peaks = alerts.withColumnsRenamed(
        {source_col: peak_col for peak_col, source_col in PEAK_COLUMNS.items()}
    )
    return _with_row_index(peaks, ["feed", "time_fetched"])


def compute_alerts_for_polls(
    polls: DataFrame,
    history: DataFrame,
    ledger: DataFrame,
    rule: BuzzRule = BuzzRule(),
    max_series_length: float = math.inf,
) -> DataFrame:
    """Return the rows that running ``get_pending_alerts`` after each poll would add to ``ledger``.

    ``history`` must end with the snapshots stored by ``polls``; all its other rows precede them.

    No loop is needed. A day's ledger is append-only, so a player alerts either at the first poll at
    or after their first buzz, or not at all that day. Only a null player affects the others: it
    can appear only in the day's first alert, and then suppresses all later ones.
    """
    first_polls = polls.groupBy("feed", calendar_day().alias("date")).agg(
        F.min("time_fetched").alias("first_poll")
    )
    keyed_history = with_player_match_key(history, rule.collated)
    buzzing_rows = (
        counter_rates(
            keyed_history, carry=["spelling"], longest_series=max_series_length
        )
        .filter(is_buzzing(rule))
        .withColumn("date", calendar_day())
        .join(first_polls, ["feed", "date"])
        .withColumn("time_fetched", F.greatest("time_fetched", "first_poll"))
    )
    earliest_candidates = (
        _summarize_with_spelling(buzzing_rows, [*SERIES, "date", "time_fetched"])
        .groupBy(*SERIES, "date")
        .agg(F.min(F.struct("time_fetched", *PEAK_COLUMNS, "spelling")).alias("first"))
        .select(*SERIES, "date", "first.*")
    )
    day_window = Window.partitionBy("feed", "date")
    fetch_time = F.col("time_fetched")
    first_alert_time = F.min(fetch_time).over(day_window)
    is_null_player = F.col("player").isNull()
    first_alert_has_null = (
        F.min(F.when(is_null_player, fetch_time))
        .over(day_window)
        .eqNullSafe(first_alert_time)
    )
    alerts = (
        exclude_ledger_matches(
            earliest_candidates, with_player_match_key(ledger, rule.collated)
        )
        .withColumn(
            "passes",
            (fetch_time == first_alert_time) | ~(is_null_player | first_alert_has_null),
        )
        .filter("passes")
    )
    return _with_row_index(restore_player_names(alerts), ["feed", "time_fetched"])


def get_alert_context(
    history: DataFrame, stored_polls: DataFrame | None = None
) -> DataFrame:
    """Return the subset of ``history`` that future alerts can depend on.

    This is each feed's latest day, plus every player's last row before it. The context can be
    updated incrementally: computing it from a previous context plus newer rows gives the same
    result as computing it from the full history, so a job never has to read the history twice.

    Pass ``stored_polls`` (the feed and time of every snapshot) to avoid scanning the history for
    the latest days.
    """
    observations = history.select(*OBSERVATION)
    poll_times = observations if stored_polls is None else stored_polls
    latest_days = poll_times.groupBy("feed").agg(
        day_start(F.max("time_fetched")).alias("since")
    )
    return get_observations_with_lookback(
        lookup(observations, latest_days, ["feed"]), F.col("since")
    )
