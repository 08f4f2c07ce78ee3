"""Primary keys and required columns, which Parquet cannot enforce by itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from jobmart.functions.numbers import bit_mask

_EXAMPLES_IN_ERROR = 5


class ConstraintError(ValueError):
    """Rows were refused because a key repeats or a required value is null."""


def find_constraint_violations(
    rows: DataFrame, key: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """One row per key value and `violation` under it, with the `row_count` at fault.

    A violation is 'repeated_key' or 'null_<column>'. Clean input gives no rows.
    """
    nulls = {f"null_{name}": f"count_if(`{name}` IS NULL)" for name in required}
    faults = {"repeated_key": "if(count(*) > 1, count(*), 0)", **nulls}
    counted = rows.groupBy(*key).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in faults.items())
    )
    faulty = counted.where(" OR ".join(f"`{name}` > 0" for name in faults))
    return faulty.unpivot(list(key), list(faults), "violation", "row_count").where(
        "row_count > 0"
    )


def enforce_constraints(
    rows: DataFrame, key: Sequence[str], required: Sequence[str], table: str
) -> None:
    """Raise `ConstraintError`, with a few examples, if the rows have any violation.

    Only a hash of each key is shuffled. The exact check runs on the rows that this leaves in doubt.
    Where the key ends in a number within a group, such as a job's runs, 64 keys share one hash and
    are ticked off as the bits of a word.
    """
    *group, last = key
    place, different = col(last), lit(1)
    if group and isinstance(rows.select(last).schema[0].dataType, IntegralType):
        place = shiftright(place.cast("bigint"), 6)
        different = coalesce(bit_count(bit_or(bit_mask(last))), different)
    hashed = rows.withColumn("_hash", xxhash64(*group, place))
    has_null = " OR ".join(["false", *(f"`{name}` IS NULL" for name in required)])
    surplus = expr(f"sum(if({has_null}, 2, 1))") - different
    doubtful = (
        hashed.groupBy("_hash").agg(surplus.alias("surplus")).where("surplus > 0")
    )
    # Sorted, this is one job; `isEmpty` would try the partitions a few at a time.
    if not doubtful.orderBy("_hash").take(1):
        return
    suspects = hashed.join(doubtful, "_hash", "left_semi")
    if examples := find_constraint_violations(suspects, key, required).take(
        _EXAMPLES_IN_ERROR
    ):
        listed = "; ".join(str(example.asDict()) for example in examples)
        raise ConstraintError(
            f"{table} is left as it was, because the new rows hold: {listed}"
        )
