"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `unix_timestamp` convert their input using the session time zone,
which shifts timestamps that fall in a daylight saving gap. These helpers are time zone independent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

from jobmart.functions.numbers import Operand, int_div, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A Monday before any real timestamp, so offsets are positive and multiples of WEEK fall on Mondays.
_EPOCH = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def timestamp_lit(value: date) -> Column:
    """Create a `timestamp_ntz` literal. A plain date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_seconds(timestamp: Operand) -> Column:
    """Convert a timestamp to whole seconds since `_EPOCH`."""
    return (to_column(timestamp) - expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: Operand) -> Column:
    """Convert seconds since `_EPOCH` to a timestamp. Inverse of `to_seconds`."""
    return add_seconds(expr(_EPOCH), seconds)


def add_seconds(timestamp: Operand, seconds: Operand) -> Column:
    """Add seconds to a timestamp, returning null if either argument is null."""
    return to_column(timestamp) + to_column(seconds).cast("interval second")


def seconds_between(start: Operand, end: Operand) -> Column:
    """Count the second boundaries crossed from `start` to `end`, so 0.9 s to 1.1 s gives 1."""
    return to_seconds(end) - to_seconds(start)


def period_number(timestamp: Operand, period_seconds: Operand) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return int_div(to_seconds(timestamp), period_seconds)


def period_start(timestamp: Operand, period_seconds: int) -> Column:
    """Return the start of the fixed-length period that contains the timestamp."""
    return from_seconds(period_number(timestamp, period_seconds) * period_seconds)


def truncate_to_second(timestamp: Operand) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_seconds(to_seconds(timestamp))


def round_to_minute(timestamp: Operand) -> Column:
    """Round a timestamp to the nearest minute; 30 seconds rounds up."""
    return from_seconds(int_div(to_seconds(timestamp) + MINUTE // 2, MINUTE) * MINUTE)


def day_of(timestamp: Operand) -> Column:
    """Return the date part of a timestamp."""
    return to_column(timestamp).cast("date")


def week_start(timestamp: Operand) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return trunc(day_of(timestamp), "week")
