"""Low-cost approximate statistics over the full log, using fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from jobmart.codes import SUCCEEDED
from jobmart.functions.times import day_of, week_start
from jobmart.operators.failures import get_errors_with_signatures
from jobmart.operators.log import deduplicate_log, filter_steps
from jobmart.operators.skew import lookup

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# With this many counters, the frequency error is under 0.1 percent of the total row count.
_MAX_TRACKED_SIGNATURES = 2000


def approx_step_percentiles(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations of successful steps per job category and week."""
    week = week_start("start_time").alias("week_start")
    executions = deduplicate_log(
        filter_steps(log, SUCCEEDED), "job_id", week, "duration_seconds"
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        lookup(executions, jobs, ["job_id"])
        .groupBy("category_name", "week_start")
        .agg(
            count("*").alias("executions"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_active_jobs(
    log: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with log rows, estimate the distinct job count over each trailing window.

    The log is scanned once into daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = (
        deduplicate_log(
            log, xxhash64("job_id").alias("job"), day_of("start_time").alias("day")
        )
        .groupBy("day")
        .agg(
            count("*").alias("day_rows"), hll_sketch_agg("job", _HLL_BITS).alias("jobs")
        )
    )

    def estimate_job_count(days: int):
        sketch = hll_union_agg(when(col("age") < days, col("jobs")), True)
        return hll_sketch_estimate(sketch).alias(f"jobs_{days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            expr("sum(day_rows) FILTER (WHERE age = 0) AS log_rows"),
            *map(estimate_job_count, window_days),
        )
        .dropna(subset="log_rows")
    )


def approx_frequent_errors(
    job_history: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return error signatures making up at least `min_share` of failures, with estimated counts.

    The threshold is 25 percent below `min_share`, so sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_k_expr = f"approx_top_k(signature, {math.ceil(2 / threshold)}, {_MAX_TRACKED_SIGNATURES})"
    return (
        get_errors_with_signatures(job_history)
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_rows")
        .selectExpr("inline(top) AS (signature, estimated_occurrences)", "total_rows")
        .where(col("estimated_occurrences") >= col("total_rows") * threshold)
    )
