"""Column expressions for rates and percentage shares, which use different rounding modes.

Rates are used in thresholds, rankings and joins, so they are exact decimals rounded half away from
zero: 23 of 160 is 14.38 percent, where doubles would give 14.37. Shares are doubles rounded half
to even.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(20,2)"

_MAX_FAST_PATH_DIVIDEND = 10**14


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. Return null for a zero divisor."""
    doubled_quotient = F.call_function(
        "div", dividend * 2, F.when(divisor != 0, divisor)
    )
    return doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))


def _hundred_times_ratio(dividend: Column, divisor: Column) -> Column:
    """Compute ``100 * dividend / divisor`` for integer inputs, to two decimal places.

    Return null on division by zero or overflow. Decimal division is much slower than integer
    division, so it is used only for dividends that would overflow integer arithmetic.
    """
    hundredths = _divide_half_up(dividend * 10_000, divisor)
    decimal_rate = F.try_divide(dividend.cast("decimal(19,0)") * 100, divisor).try_cast(
        RATE_TYPE
    )
    use_fast_path = dividend.between(-_MAX_FAST_PATH_DIVIDEND, _MAX_FAST_PATH_DIVIDEND)
    return F.when(use_fast_path, _from_hundredths(hundredths)).otherwise(decimal_rate)


def _from_hundredths(hundredths: Column) -> Column:
    return (hundredths * Decimal("0.01")).cast(RATE_TYPE)


def _seconds_to_minute_hundredths(seconds: Column) -> Column:
    """Convert seconds to hundredths of a minute, rounding half up. Assumes non-negative input."""
    return F.call_function("div", seconds * 100 + 30, F.lit(60))


def counter_delta(current: Column, previous: Column) -> Column:
    """Return the change in a counter, which is negative after a reset."""
    return F.try_subtract(current, previous)


def pct_change(delta: Column, current: Column) -> Column:
    """Return ``delta`` as a percentage of the current value, so 100 to 200 is 50 percent."""
    return _hundred_times_ratio(delta, current)


def elapsed_minutes(seconds: Column) -> Column:
    """Convert whole elapsed seconds to minutes, rounded to two decimal places."""
    return _from_hundredths(_seconds_to_minute_hundredths(seconds))


def rate_per_minute(delta: Column, seconds: Column) -> Column:
    """Divide ``delta`` by ``elapsed_minutes``. The minutes are rounded before the division."""
    return _hundred_times_ratio(delta, _seconds_to_minute_hundredths(seconds))


def pct_share(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal, or null if ``whole`` is zero."""
    return F.rint(F.try_divide(part.cast("double"), whole.cast("double")) * 1000) / 10


def array_sum(counts: Column) -> Column:
    """Sum an array's non-null counts as a decimal to avoid overflow."""
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(F.array_compact(counts), zero, lambda acc, count: acc + count)
