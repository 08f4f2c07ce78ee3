"""Integer arithmetic. Spark's `/` and `avg` return doubles, but the mart truncates to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, nullif

Operand = Column | str | int


def to_column(value: Operand) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def int_div(dividend: Operand, divisor: Operand) -> Column:
    """Return the truncated quotient as a bigint."""
    return call_function("div", to_column(dividend), to_column(divisor))


def int_mean(total: Operand, count: Operand) -> Column:
    """Return the mean `total / count` truncated to an int, or null if `count` is 0."""
    return int_div(total, nullif(to_column(count), lit(0))).cast("int")


def coalesce_zero(value: Operand) -> Column:
    """Replace null with 0."""
    return coalesce(to_column(value), lit(0))


def bit_mask(col_name: str) -> Column:
    """Return a 64-bit mask with one bit set, at the position of the column's value modulo 64."""
    return expr(f"shiftleft(1L, CAST(`{col_name}` & 63 AS INT))")
