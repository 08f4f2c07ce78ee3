"""Duration statistics: distributions, trends and per-step breakdowns.

`runs` and `steps` are the `job_runs` and `step_runs` rows of complete runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    log1p,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    var_pop,
)

from jobmart.codes import OUTCOME_STEP_ID
from jobmart.functions.numbers import int_mean
from jobmart.functions.times import DAY, day_of, timestamp_lit, seconds_between
from jobmart.operators.history import RUN_KEYS
from jobmart.operators.quantiles import exact_percentiles
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize

_STEP_KEYS = ["job_id", "step_id"]


def duration_percentiles(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per step, with job-level percentiles as step 0."""
    columns = [*_STEP_KEYS, "duration_seconds"]
    job_durations = runs.withColumn("step_id", lit(OUTCOME_STEP_ID))
    durations = steps.select(columns).union(job_durations.select(columns))
    percentiles = dict(
        min_seconds=0, p50_seconds=50, p90_seconds=90, p99_seconds=99, max_seconds=100
    )
    stats = exact_percentiles(durations, _STEP_KEYS, "duration_seconds", **percentiles)
    return stats.withColumnRenamed("n", "executions")


def rolling_step_baselines(steps: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute a step's trailing `window_days` execution count and mean for each day it ran."""
    daily_totals = steps.groupBy(
        *_STEP_KEYS, day_of("start_time").alias("baseline_date")
    ).agg(
        count("*").alias("day_executions"),
        F.sum("duration_seconds").alias("day_seconds"),
    )
    rolling_window = (
        Window.partitionBy(*_STEP_KEYS)
        .orderBy(unix_date("baseline_date"))
        .rangeBetween(1 - window_days, 0)
    )
    executions = F.sum("day_executions").over(rolling_window)
    return daily_totals.select(
        *_STEP_KEYS,
        "baseline_date",
        executions.alias("executions"),
        int_mean(F.sum("day_seconds").over(rolling_window), executions).alias(
            "avg_duration_seconds"
        ),
    )


def duration_outliers(
    runs: DataFrame, mad_threshold: int = 5, min_runs: int = 10
) -> DataFrame:
    """Return runs more than `mad_threshold` median absolute deviations (MAD) from the job's median.

    The MAD is floored at one second, so minor variations in stable jobs are not flagged.
    """
    runs = materialize(runs.select(*RUN_KEYS, "duration_seconds"))
    medians = exact_percentiles(runs, ["job_id"], "duration_seconds", median_seconds=50)
    abs_deviation = expr("abs(duration_seconds - median_seconds)")
    runs_with_median = lookup(runs, medians.where(col("n") >= min_runs), ["job_id"])
    runs_with_median = runs_with_median.withColumn("distance", abs_deviation)
    mad_stats = exact_percentiles(
        runs_with_median, ["job_id", "median_seconds"], "distance", mad_seconds=50
    )
    is_outlier = (
        abs_deviation > greatest("mad_seconds", lit(1)).cast("bigint") * mad_threshold
    )
    return lookup(runs, mad_stats, ["job_id"], condition=is_outlier).selectExpr(
        *RUN_KEYS,
        "duration_seconds",
        "median_seconds",
        "mad_seconds",
        "if(duration_seconds > median_seconds, 'slow', 'fast') AS direction",
    )


def duration_trends(runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Compute the least-squares slope of each job's duration, in seconds per day."""
    # A recent reference date keeps the values small, which preserves the slope's precision.
    start_offset = seconds_between(timestamp_lit(date(2020, 1, 1)), "start_time")
    return (
        runs.withColumn("second", start_offset)
        .groupBy("job_id")
        .agg(
            count("*").alias("runs"),
            avg("duration_seconds").alias("mean_seconds"),
            regr_slope("duration_seconds", "second").alias("slope"),
            expr("min(second) < max(second) AS starts_differ"),
            expr("min(duration_seconds) < max(duration_seconds) AS durations_differ"),
        )
        .where(f"runs >= {min_runs} AND starts_differ")
        .selectExpr(
            "job_id",
            "runs",
            "mean_seconds",
            f"if(durations_differ, slope * {DAY}, 0) AS seconds_per_day",
        )
    )


def bottleneck_steps(
    step_baselines: DataFrame, job_steps: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each job's `top_n` slowest steps, with their `share` of its baseline duration."""
    job_window = Window.partitionBy("job_id")
    ranked = step_baselines.withColumns(
        {
            "place": row_number().over(
                job_window.orderBy(desc("avg_duration_seconds"), "step_id")
            ),
            "share": try_divide(
                "avg_duration_seconds", F.sum("avg_duration_seconds").over(job_window)
            ),
        }
    )
    return (
        ranked.where(col("place") <= top_n)
        .join(job_steps, _STEP_KEYS, "left")
        .select(
            "job_id", "place", "step_id", "step_name", "avg_duration_seconds", "share"
        )
    )


def duration_shifts(
    runs: DataFrame, factor: float = 1.5, min_days: int = 7
) -> DataFrame:
    """Detect sustained level shifts in job duration, where the overall mean fits neither period.

    Each day with runs is one observation: its mean of ln(1 + seconds). `shifted_on` is the change
    point that best splits this series in two. It is reported if the level changed by at least
    `factor` and the split explains at least half of the variance. `seconds_before` and
    `seconds_after` are each segment's mean level converted back to seconds.
    """
    job_window = Window.partitionBy("job_id")
    preceding_window = job_window.orderBy("shifted_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_splits = (
        runs.groupBy("job_id", day_of("start_time").alias("shifted_on"))
        .agg(avg(log1p("duration_seconds")).alias("level"))
        .select(
            "job_id",
            "shifted_on",
            count("*").over(preceding_window).alias("days_before"),
            avg("level").over(preceding_window).alias("before"),
            count("*").over(job_window).alias("days"),
            F.sum("level").over(job_window).alias("total"),
            var_pop("level").over(job_window).alias("variance"),
        )
        .selectExpr("*", "days - days_before AS days_after")
        .where(least("days_before", "days_after") >= min_days)
        .selectExpr(
            "*", "try_divide(total - before * days_before, days_after) AS after"
        )
        .selectExpr(
            "*",
            "pow((after - before) / days, 2) * days_before * days_after AS explained",
        )
    )
    rank_window = job_window.orderBy(F.round("explained", 9).desc(), "shifted_on")
    return (
        candidate_splits.withColumn("place", row_number().over(rank_window))
        .where(
            f"place = 1 AND abs(after - before) >= ln({factor}) AND explained >= variance / 2"
        )
        .selectExpr(
            "job_id",
            "shifted_on",
            "days_before",
            "days_after",
            "expm1(before) AS seconds_before",
            "expm1(after) AS seconds_after",
        )
    )
