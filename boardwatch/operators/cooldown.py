"""Apply the alert cooldown, where whether a poll alerts depends on the previous alert.

After an alert, the next one is the first poll that has a name missing from that alert (``NEW``) or
that has any name once the cooldown has elapsed (``EXPIRED``). Window functions cannot express this
recurrence, so each series is scanned in time order, in constant memory.

A series too large for one task is first split into periods of one cooldown each. For every poll in
a period, a transition records the first alert in a later period, assuming that poll alerts.
Following the transitions from the first alert gives each period's actual first alert, after which
the periods are scanned independently.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import to_microseconds, period_number
from boardwatch.operators.graphs import find_reachable_nodes
from boardwatch.operators.skew import apply_by_key_size
from boardwatch.session import materialize

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST, NEW, EXPIRED = "first", "new", "expired"

# Break-even point: scanning this many polls in one task costs about as much as splitting them.
MAX_POLLS_PER_TASK = 2_000_000


def select_alerting_polls(
    polls: DataFrame,
    keys: Sequence[str],
    cooldown: timedelta,
    max_polls_per_task: int = MAX_POLLS_PER_TASK,
) -> DataFrame:
    """Return the rows of ``polls`` that trigger an alert, each with its ``reason``.

    ``polls`` has one row per non-null ``keys`` and ``time_fetched``, with an array of ``names``.
    The input ``reason`` is why the poll would alert if no earlier one has, or null if it would not.
    """

    def scan_full_series(series: DataFrame) -> DataFrame:
        return _scan_for_alerts(series, keys, cooldown)

    def scan_by_period(series: DataFrame) -> DataFrame:
        periods = _split_into_periods(series, keys, cooldown)
        return _scan_for_alerts(periods, [*keys, "period"], cooldown).drop("period")

    return apply_by_key_size(
        materialize(polls), keys, scan_full_series, scan_by_period, max_polls_per_task
    )


def _get_poll_timestamps(polls: pa.RecordBatch | pa.Table) -> list[int]:
    return polls["time_fetched"].cast(pa.int64()).to_pylist()


def _scan_for_alerts(
    polls: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    cooldown_us = to_microseconds(cooldown)

    def filter_alerts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_alert_key = None
        sent_names = set()
        sent_at = 0
        for batch in batches:
            reasons = batch["reason"].to_pylist()
            series_keys = zip(*(batch[key].to_pylist() for key in keys))
            rows = zip(
                series_keys, _get_poll_timestamps(batch), batch["names"].to_pylist()
            )
            for i, (series_key, timestamp, names) in enumerate(rows):
                if series_key == last_alert_key:
                    expired_reason = (
                        EXPIRED
                        if names and timestamp - sent_at >= cooldown_us
                        else None
                    )
                    reasons[i] = expired_reason if sent_names.issuperset(names) else NEW
                if reasons[i]:
                    last_alert_key = series_key
                    sent_names = set(names)
                    sent_at = timestamp
            reason_array = pa.array(reasons, batch["reason"].type)
            reason_index = batch.schema.get_field_index("reason")
            yield batch.set_column(reason_index, "reason", reason_array).filter(
                reason_array.is_valid()
            )

    sorted_polls = polls.repartition(*keys).sortWithinPartitions(*keys, "time_fetched")
    return sorted_polls.mapInArrow(filter_alerts, polls.schema)


def _split_into_periods(
    polls: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Assign each poll a ``period``, and set ``reason`` only on each period's first alert."""
    poll_keys = [*keys, "time_fetched"]
    first_alerts = (
        polls.filter(F.col("reason").isNotNull())
        .groupBy(*keys)
        .agg(F.min(F.struct("time_fetched", "reason")).alias("opening"))
        .select(*keys, "opening.*")
    )
    # Only the first alert of a series may have no names.
    eligible_polls = materialize(
        polls.drop("reason")
        .join(first_alerts, poll_keys, "left")
        .filter((F.size("names") > 0) | F.col("reason").isNotNull())
        .withColumn("period", period_number("time_fetched", cooldown))
        .drop("reason")
    )
    transitions = materialize(_find_period_transitions(eligible_polls, keys, cooldown))
    alerts = find_reachable_nodes(
        transitions.drop("reason"), first_alerts, keys, "time_fetched", "exit_time"
    )
    period_first_alerts = transitions.join(alerts, poll_keys, "left_semi").select(
        *keys, F.col("exit_time").alias("time_fetched"), "reason"
    )
    return eligible_polls.join(
        first_alerts.unionByName(period_first_alerts), poll_keys, "left"
    )


def _find_period_transitions(
    polls: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """For each poll, find the first alert after its period and the reason, assuming it alerts.

    That alert is either in the next non-empty period or is the first poll of the one after, so
    each group holds two periods plus one poll.
    """
    cooldown_us = to_microseconds(cooldown)
    period_window = Window.partitionBy(*keys).orderBy("period")
    periods = (
        polls.groupBy(*keys, "period")
        .agg(F.min("time_fetched").alias("opens_at"))
        .withColumns(
            {f"back_{n}": F.lag("period", n).over(period_window) for n in (1, 2)}
        )
    )
    is_first_in_period = F.col("time_fetched") == F.col("opens_at")
    source_periods = F.array_compact(
        F.array("period", "back_1", F.when(is_first_in_period, F.col("back_2")))
    )

    def compute_transitions(group: pa.Table) -> pa.Table:
        group = group.sort_by("time_fetched")
        period_size = group["period"].to_pylist().count(group["seen_from"][0].as_py())
        next_alerts = _find_next_alerts(
            _get_poll_timestamps(group), group["names"].to_pylist(), cooldown_us
        )
        for i in reversed(range(period_size)):
            if next_alerts[i][0] < period_size:
                next_alerts[i] = next_alerts[next_alerts[i][0]]
        targets = pa.array(
            [
                target if target < len(group) else None
                for target, _ in next_alerts[:period_size]
            ],
            pa.int64(),
        )
        return (
            group.select([*keys, "time_fetched"])[:period_size]
            .append_column("exit_time", group["time_fetched"].take(targets))
            .append_column(
                "reason",
                pa.array(
                    [reason for _, reason in next_alerts[:period_size]], pa.string()
                ),
            )
        )

    schema = polls.select(*keys, "time_fetched").schema.toDDL()
    return (
        polls.join(periods, [*keys, "period"])
        .select(
            *keys,
            "period",
            "time_fetched",
            "names",
            F.explode(source_periods).alias("seen_from"),
        )
        .groupBy(*keys, "seen_from")
        .applyInArrow(
            compute_transitions, f"{schema}, exit_time timestamp_ntz, reason string"
        )
        .filter(F.col("exit_time").isNotNull())
    )


def _find_next_alerts(
    timestamps: list[int], names: list[list[str]], cooldown_us: int
) -> list[tuple[int, str]]:
    """Return the (index, reason) of each poll's next alert; one past the end means there is none.

    The stack work is linear in the number of polls: a poll whose names are a subset of an earlier
    poll's can never be the first to introduce a new name, so it is popped permanently.
    """
    next_alerts, stack = [], []
    for i in reversed(range(len(timestamps))):
        sent_names = set(names[i])
        while stack and sent_names.issuperset(names[stack[-1]]):
            stack.pop()
        new_index = stack[-1] if stack else len(timestamps)
        expired_index = bisect_left(timestamps, timestamps[i] + cooldown_us)
        next_alerts.append(
            (new_index, NEW) if new_index <= expired_index else (expired_index, EXPIRED)
        )
        stack.append(i)
    return next_alerts[::-1]
