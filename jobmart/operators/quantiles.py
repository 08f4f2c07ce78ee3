"""Exact percentiles of integer values, computed from a histogram to avoid sorting each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return each group's row count `n` and one column per named percentile.

    Uses the nearest-rank method: the value at 1-based position ceil(percentile * n / 100), with 0
    giving the minimum and 100 the maximum. Rows are first counted per value and input partition,
    which keeps a group's rows adjacent so their keys compress, and keeps large groups distributed.
    Only the counts go to a single task, and durations in seconds have low cardinality.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        rows.select(*keys, value, spark_partition_id().alias("_part"))
        .repartition(*keys, "_part")
        .groupBy(*keys, "_part", value)
        .count()
        .withColumn("n", F.sum("count").over(group_window))
        .withColumn("reached", F.sum("count").over(group_window.orderBy(value)))
    )
    return histogram.groupBy(*keys, "n").agg(
        *(
            expr(
                f"min(`{value}`) FILTER (WHERE reached * 100 >= n * {percentile})"
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
