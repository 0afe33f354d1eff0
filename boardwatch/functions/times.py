"""Arithmetic on local timestamps (``timestamp_ntz``), independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert to the session time zone first, which shifts results
around DST transitions. These functions use interval arithmetic instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def _to_column(time: Column | str) -> Column:
    return F.col(time) if isinstance(time, str) else time


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_day(time: Column | str = "time_fetched") -> Column:
    """Return the date part of ``time``."""
    return _to_column(time).cast("date")


def day_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of the day."""
    return calendar_day(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return day_start(time) + F.make_dt_interval(hours=F.hour(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(calendar_day(time), "week")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def nearest_second(time: Column | str) -> Column:
    """Round ``time`` half up to the nearest second."""
    seconds = whole_seconds(
        day_start(time), _to_column(time) + timedelta(milliseconds=500)
    )
    return day_start(time) + F.make_dt_interval(secs=seconds)


def epoch_micros(time: Column | str) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return F.unix_micros(
        F.timestamp_seconds(seconds_between(timestamp_literal(_EPOCH), time))
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains ``time``."""
    time_micros = epoch_micros(time)
    window_micros = F.lit(to_microseconds(duration))
    return F.call_function(
        "div", time_micros - F.pmod(time_micros, window_micros), window_micros
    )


def has_min_age(time: Column | str, now: Column | str, min_age: timedelta) -> Column:
    """Check whether ``time`` is at least ``min_age`` before ``now``."""
    return _to_column(time) <= _to_column(now) - min_age
