"""Hot-key detection and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

# Session config key: the minimum row count at which a group is split across several tasks.
HOT_GROUP_ROWS = "spark.jobmart.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = "20000"
_MAX_HOT_GROUPS = 100_000


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which this session treats a group as hot."""
    return int(spark.conf.get(HOT_GROUP_ROWS, _DEFAULT_HOT_GROUP_ROWS))


def find_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    from_rows: int | None = None,
) -> DataFrame:
    """Return the groups too large for one task, with `group_rows` and any extra aggregates.

    The result is capped at the 100,000 largest groups, so it is safe to broadcast. A group beyond
    the cap holds under 1/100,000 of the rows and is processed unsplit, so the result affects only
    how work is distributed, never the output rows.
    """
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("group_rows"), *aggregates)
    hot_groups = group_sizes.where(
        f"group_rows >= {from_rows or get_hot_group_threshold(rows.sparkSession)}"
    )
    return hot_groups.orderBy(desc("group_rows"), *keys).limit(_MAX_HOT_GROUPS)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that may be too large to broadcast, splitting hot keys.

    Adaptive execution splits a skewed join only if both inputs come directly from a shuffle and
    the next operator does not reuse its partitioning. Adding a hash of the keys to the join key
    ensures both, even between aggregations on the same keys. `how` must be an inner or left join
    type.
    """
    right_keys = [f"_their_{key}" for key in keys]
    key_conditions = [
        f"`{left_key}` = `{right_key}`" for left_key, right_key in zip(keys, right_keys)
    ]
    join_expr = expr(" AND ".join(key_conditions)) & (
        F.hash(*keys) == F.hash(*right_keys)
    )
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(
        renamed, join_expr if condition is None else join_expr & condition, how
    ).drop(*right_keys)
