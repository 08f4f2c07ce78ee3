"""Helpers for the scheduler's packed integers: YYYYMMDD dates and HHMMSS times and durations.

There are no leading zeros, so the time 3000 is 00:30:00. Packed values are passed by column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_get, col, dayofweek, expr

# The earliest and latest dates that the scheduler can store.
FIRST_DATE, LAST_DATE = 17530101, 99991231


def _field_exprs(col_name: str) -> tuple[str, str, str]:
    return (
        f"(`{col_name}` div 10000)",
        f"(`{col_name}` div 100 % 100)",
        f"(`{col_name}` % 100)",
    )


def unpack_timestamp(date_col: str, time_col: str | None = None) -> Column:
    """Convert a valid packed date and time to `timestamp_ntz`. The time defaults to midnight."""
    time_fields = _field_exprs(time_col) if time_col else ("0", "0", "0")
    return expr(
        f"try_make_timestamp_ntz({', '.join(_field_exprs(date_col) + time_fields)})"
    )


def unpack_seconds(col_name: str) -> Column:
    """Convert a packed duration or time to seconds. Fields are not capped: 1000000 is 100 hours."""
    hours, minutes, seconds = _field_exprs(col_name)
    return expr(f"CAST({hours} * 3600 + {minutes} * 60 + {seconds} AS INT)")


def pack_seconds(col_name: str) -> Column:
    """Convert seconds to a packed HHMMSS integer. Inverse of `unpack_seconds`."""
    hours = f"`{col_name}` div 3600"
    minutes = f"`{col_name}` div 60 % 60"
    seconds = f"`{col_name}` % 60"
    return expr(f"CAST({hours} * 10000 + {minutes} * 100 + {seconds} AS INT)")


def is_valid_date(col_name: str) -> Column:
    """Check whether a packed date is a valid calendar date within the scheduler's range."""
    _, month, day = _field_exprs(col_name)
    # Fast path: days 1-28 exist in every month, so about 90% of rows skip the timestamp conversion.
    trivially_valid = expr(f"{month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 28")
    in_range = col(col_name).between(FIRST_DATE, LAST_DATE)
    return in_range & (trivially_valid | unpack_timestamp(col_name).isNotNull())


def is_valid_time(col_name: str) -> Column:
    """Check whether a packed time is between 00:00:00 and 23:59:59 inclusive."""
    hours, minutes, seconds = _field_exprs(col_name)
    return expr(
        f"`{col_name}` >= 0 AND {hours} < 24 AND {minutes} < 60 AND {seconds} < 60"
    )


def has_weekday(mask_col: str, day: Column) -> Column:
    """Check whether a weekday bitmask (Sunday 1, Monday 2, ..., Saturday 64) includes the date."""
    return bit_get(mask_col, dayofweek(day) - 1) == 1
