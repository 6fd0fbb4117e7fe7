"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit, pmod, window

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def bin_start(column: str, width: str) -> Column:
    """Return the start of the timestamp's epoch-aligned bin of ``width`` (e.g. ``"5 minutes"``).

    Rows with a null timestamp are dropped. Each ``select`` or ``groupBy`` can use only one width.
    """
    return window(column, width)["start"]


def to_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 in wall-clock time."""
    return expr(f"(`{column}` - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds, as used by pandas, to a timestamp floored to microseconds."""
    return from_micros(call_function("div", floor_to(nanos, 1000), lit(1000)))


def floor_to(micros: Column, step: Column | int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including negative (pre-1970) values."""
    return micros - pmod(micros, lit(step))


def validate_hour(hour: int) -> int:
    """Return ``hour`` if it is an hour of the day, else raise ``ValueError``."""
    if hour not in range(24):
        raise ValueError(f"hour must be from 0 to 23, not {hour!r}")
    return hour


def within_hours(column: str, start_hour: int, end_hour: int) -> Column:
    """Return whether the hour of day is in the inclusive range; 22 to 5 wraps past midnight."""
    hour = F.hour(column)
    after = hour >= validate_hour(start_hour)
    before = hour <= validate_hour(end_hour)
    return after & before if start_hour <= end_hour else after | before
