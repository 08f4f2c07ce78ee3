"""Skew-resistant cumulative aggregates over ordered rows.

A window partitioned by job sends the largest job's entire history to a single task.
`with_cumulative_aggregates` instead range-partitions such a group into slices, aggregates within
each slice, and combines the result with the aggregate of the preceding slices. Row numbers, prefix
sums, lag and as-of lookups can all be expressed this way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from jobmart.functions.numbers import Operand, to_column, coalesce_zero
from jobmart.operators.skew import get_hot_group_threshold, find_hot_groups
from jobmart.sources.scratch import materialize

# Slices are hash-partitioned across tasks, so load is balanced only if each task gets several.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class CumulativeAggregate:
    """A cumulative aggregate of `value`, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def total(value: Operand, inclusive: bool = True) -> CumulativeAggregate:
    """Build a cumulative sum that starts at 0. `total(1)` gives 1-based row numbers."""
    return CumulativeAggregate(
        to_column(value),
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
        inclusive,
    )


def cumulative_max(value: Operand, inclusive: bool = True) -> CumulativeAggregate:
    """Build a cumulative maximum. A struct that starts with the sort key gives the latest row."""
    return CumulativeAggregate(to_column(value), F.max, greatest, inclusive)


def cumulative_min(value: Operand, inclusive: bool = True) -> CumulativeAggregate:
    """Build a cumulative minimum."""
    return CumulativeAggregate(to_column(value), F.min, least, inclusive)


def with_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Add one column per cumulative aggregate, partitioned by `keys` and sorted by `order_by`.

    Rows tied on all sort columns are ordered arbitrarily. Without keys, all rows form one group.
    The input is materialized eagerly to find the hot groups that need splitting.
    """
    if not keys:
        single_group = rows.withColumn("_all", lit(0))
        return with_cumulative_aggregates(
            single_group, ["_all"], order_by, descending=descending, **aggregates
        ).drop("_all")

    keys = list(keys)
    sort_columns = [desc(name) if descending else asc(name) for name in order_by]
    rows = materialize(rows)
    hot_groups = find_hot_groups(rows, keys)
    if hot_groups.isEmpty():
        return _accumulate_within_partitions(rows, keys, sort_columns, aggregates)

    hot_groups = broadcast(materialize(hot_groups))
    sliced_rows = _range_partition_hot_groups(rows, hot_groups, keys, sort_columns)
    hot_result = _accumulate_within_partitions(
        sliced_rows,
        [*keys, "_slice"],
        sort_columns,
        aggregates,
        _compute_slice_prefixes(sliced_rows, keys, aggregates),
    )
    non_hot_result = _accumulate_within_partitions(
        rows.join(hot_groups, keys, "left_anti"), keys, sort_columns, aggregates
    )
    return non_hot_result.unionByName(hot_result.drop("_slice")).select(
        *rows.columns, *aggregates
    )


def _accumulate_within_partitions(
    rows: DataFrame,
    partition_keys: list[str],
    sort_columns: list[Column],
    aggregates: dict[str, CumulativeAggregate],
    prefixes: DataFrame | None = None,
) -> DataFrame:
    """Compute cumulative aggregates within each partition, starting from `prefixes` if given."""
    window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
    rows = rows.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if prefixes is None:
        initial_values = dict.fromkeys(aggregates, lit(None))
    else:
        # The window leaves the rows partitioned and sorted, so this join doesn't reshuffle them.
        rows = rows.join(prefixes, partition_keys, "left")
        initial_values = {name: col("_carried")[name] for name in aggregates}
    combined = {
        name: agg.combine(initial_values[name], col(name))
        for name, agg in aggregates.items()
    }
    return rows.withColumns(combined).drop("_carried")


def _range_partition_hot_groups(
    rows: DataFrame, hot_groups: DataFrame, keys: list[str], sort_columns: list[Column]
) -> DataFrame:
    """Range-partition the hot groups' rows in sort order, adding the partition id as `_slice`.

    Boundaries are sampled from the data, so slices stay balanced despite bursts, outlier dates and
    many ties. The result is materialized because both consumers must see the same boundaries.
    """
    spark = rows.sparkSession
    target_slices = math.ceil(
        hot_groups.agg(F.sum("group_rows")).first()[0] / get_hot_group_threshold(spark)
    )
    num_slices = min(
        target_slices,
        _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_rows = rows.join(hot_groups, keys, "left_semi")
    partitioned = hot_rows.repartitionByRange(
        num_slices, *keys, *sort_columns, F.hash(*rows.columns)
    )
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _compute_slice_prefixes(
    sliced_rows: DataFrame, keys: list[str], aggregates: dict[str, CumulativeAggregate]
) -> DataFrame:
    """For each slice of a group, compute every aggregate over the preceding slices."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_rows.groupBy(*keys, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_slices)
                for name, agg in aggregates.items()
            }
        )
        .select(*keys, "_slice", struct(*aggregates).alias("_carried"))
    )
