"""Baseline durations computed directly from the log in a single query plan.

The results match those of the stages in `history`. Forecasts need neither run numbers nor
intermediate tables, so this skips sorting the runs and materializes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr, lit, row_number, when

from jobmart.codes import OUTCOME_STEP_ID, SUCCEEDED
from jobmart.functions.numbers import int_mean
from jobmart.functions.times import WEEK, day_of, period_start, week_start
from jobmart.operators.history import join_steps_to_runs
from jobmart.operators.log import filter_outcomes, filter_steps
from jobmart.sources.layouts import JOB_BASELINES, STEP_BASELINES


def weekly_totals(log: DataFrame) -> DataFrame:
    """Sum `executions`, `seconds` and `retries` per job, `run_week`, `step_count` and step.

    Step 0 holds the run-level totals. `step_count` is the number of distinct steps in those
    runs, so the sums stay valid when a job's definition changes.
    """
    sums = (F.sum(name).alias(name) for name in ("executions", "seconds", "retries"))
    run_week = period_start("run_start", WEEK).alias("run_week")
    return (
        _run_totals(log).groupBy("job_id", run_week, "step_count", "step_id").agg(*sums)
    )


def usual_durations(log: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Return the `mean_durations` of complete runs per step, with job-level means as step 0."""
    return complete_run_means(_run_totals(log), job_dim)


def complete_run_means(totals: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Return the `mean_durations` of totals whose `step_count` matches the job's current one."""
    means = mean_durations(totals, "step_count")
    return means.join(job_dim, ["job_id", "step_count"], "left_semi").drop("step_count")


def mean_durations(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each step's count and means from sums of `executions`, `seconds` and `retries`."""
    executions = F.sum("executions")
    return totals.groupBy("job_id", "step_id", *extra_keys).agg(
        executions.cast("int").alias("count"),
        int_mean(F.sum("seconds"), executions).alias("avg_duration_seconds"),
        int_mean(F.sum("retries"), executions).alias("avg_retries"),
    )


def select_step_baselines(means: DataFrame) -> DataFrame:
    """Select the `step_baselines` rows and columns from the mean durations."""
    return filter_steps(means).select(STEP_BASELINES.columns)


def select_job_baselines(means: DataFrame) -> DataFrame:
    """Select the `job_baselines` rows and columns from the mean durations."""
    job_means = filter_outcomes(means).select(
        "job_id", "count", "avg_duration_seconds", "avg_retries"
    )
    return job_means.toDF(*JOB_BASELINES.columns)


def profiles(means: DataFrame) -> DataFrame:
    """Combine job and step baselines into one row per job, so a forecast needs only one join.

    `steps` has one entry per step id, so it is bounded at 32,767 entries per job.
    """
    outcome_filter = f"FILTER (WHERE step_id = {OUTCOME_STEP_ID})"
    step_struct = (
        f"if(step_id > {OUTCOME_STEP_ID}, struct(step_id, avg_duration_seconds), NULL)"
    )
    return means.groupBy("job_id").agg(
        expr(f"max(count) {outcome_filter} AS execution_count"),
        expr(f"max(avg_duration_seconds) {outcome_filter} AS average_duration_seconds"),
        expr(f"sort_array(collect_list({step_struct})) AS steps"),
    )


def profiles_from_baselines(
    step_baselines: DataFrame, job_baselines: DataFrame
) -> DataFrame:
    """Build `profiles` from the step and job baseline tables."""
    job_means = job_baselines.select(
        "job_id", lit(OUTCOME_STEP_ID), "execution_count", "average_duration_seconds"
    )
    return profiles(step_baselines.select(STEP_BASELINES.columns).union(job_means))


def _run_totals(log: DataFrame) -> DataFrame:
    runs = filter_outcomes(log, SUCCEEDED).selectExpr(
        "job_id",
        "instance_id AS run_id",
        "start_time AS run_start",
        "end_time AS run_end",
        "CAST(duration_seconds AS BIGINT) AS run_seconds",
        "retries_attempted AS run_retries",
    )
    # Partition by job and week so partial aggregation shrinks the next shuffle. Skewed weeks are
    # split by day, except for runs that extend into another week, which might not be skewed.
    week = week_start("run_start")
    partition_cols = ["job_id", "_week", "_day"]
    day = when(col("crowded") & (week == week_start("run_end")), day_of("run_start"))
    executions = join_steps_to_runs(log, runs, distinct_runs=True)
    run_window = Window.partitionBy(
        *partition_cols, "run_id", "run_start", "run_seconds", "run_retries"
    )
    step_window = run_window.orderBy("step_id")
    step_struct = (
        "struct(step_id, CAST(duration_seconds AS BIGINT) AS seconds, 0 AS retries)"
    )
    run_struct = f"struct({OUTCOME_STEP_ID} AS step_id, run_seconds AS seconds, run_retries AS retries)"
    return (
        executions.withColumns({"_week": week, "_day": day})
        .repartition(*partition_cols)
        .withColumns(
            {
                "nth": row_number().over(step_window),
                "rank": dense_rank().over(step_window),
            }
        )
        .withColumn("step_count", F.max("rank").over(run_window))
        .selectExpr(
            "job_id",
            "run_start",
            "step_count",
            "1L AS executions",
            f"inline(if(nth = 1, array({step_struct}, {run_struct}), array({step_struct})))",
        )
    )
