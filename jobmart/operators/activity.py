"""Find running jobs and estimate their completion times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when

from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.text import normalise_job_name
from jobmart.functions.times import (
    add_seconds,
    round_to_minute,
    seconds_between,
    truncate_to_second,
)

IS_OPEN = "start_execution_date IS NOT NULL AND stop_execution_date IS NULL"
PROGRESS = (
    "job_id",
    "start_execution_date",
    "last_executed_step_id",
    "last_executed_step_date",
)
ESTIMATE = (
    "CurrentDuration",
    "ExecutionCount",
    "AverageDuration",
    "EstimatedCompletion",
)


def latest_session(sessions: DataFrame) -> DataFrame:
    """Return one row with the latest `session_id`, which is null if the scheduler never started."""
    return sessions.agg(F.max("session_id").alias("session_id"))


def get_open_activity(job_activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the latest session's activity rows that have started but not stopped.

    Rows from older sessions stay open indefinitely if a scheduler shutdown interrupted their run.
    """
    is_latest_session = col("session_id") == latest_session(sessions).scalar()
    return job_activity.where(IS_OPEN).where(is_latest_session).select(*PROGRESS)


def running_jobs(
    job_activity: DataFrame, sessions: DataFrame, excluded_jobs: DataFrame
) -> DataFrame:
    """Return open activity, omitting jobs that are excluded from the dashboard."""
    return get_open_activity(job_activity, sessions).join(
        excluded_jobs, "job_id", "left_anti"
    )


def exclusions_by_name(jobs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ids of jobs matching any of `names`, ignoring case and trailing spaces."""
    normalised_names = [normalise_job_name(lit(name)) for name in names]
    return jobs.where(normalise_job_name("name").isin(normalised_names)).select(
        "job_id"
    )


def with_estimates(running: DataFrame, profiles: DataFrame, as_of: Column) -> DataFrame:
    """Add the `ESTIMATE` columns and the job's profile to running jobs.

    `AverageDuration` is the remaining time: the summed average durations of all steps after the
    last executed one. If there are none, it is null rather than 0, and so is the estimate. Time
    already spent in the current step is not deducted. `as_of` may vary by row.
    """
    remaining = avg_seconds_after(coalesce_zero("last_executed_step_id"))
    return (
        running.join(profiles, "job_id", "left")
        .withColumns(
            {
                "CurrentDuration": seconds_between("start_execution_date", as_of).cast(
                    "int"
                ),
                "ExecutionCount": col("execution_count"),
                "AverageDuration": remaining.cast("int"),
            }
        )
        .withColumn(
            "EstimatedCompletion",
            round_to_minute(add_seconds(as_of, "AverageDuration")),
        )
        .drop("steps")
    )


def active_job_etas(
    running: DataFrame, profiles: DataFrame, as_of: Column
) -> DataFrame:
    """Return each running job's elapsed seconds, complete run count, remaining seconds and ETA."""
    return with_estimates(running, profiles, as_of).select("job_id", *ESTIMATE)


def remaining_seconds(running: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum the average durations of the remaining steps for each running job that has any."""
    remaining = avg_seconds_after(coalesce_zero("last_executed_step_id")).alias(
        "job_step_average_duration"
    )
    return running.join(profiles, "job_id").select("job_id", remaining).dropna()


def job_average_estimate() -> Column:
    """Return the run's start time plus its job's average duration, rounded to the minute."""
    return round_to_minute(
        add_seconds("start_execution_date", "average_duration_seconds")
    )


def eta_from_job_average(running: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a simple ETA that ignores the current time and step progress; it may be in the past."""
    return running.join(profiles, "job_id", "left").select(
        "job_id",
        "start_execution_date",
        "average_duration_seconds",
        job_average_estimate().alias("EstimatedCompletion"),
    )


def eta_progress_adjusted(
    running: DataFrame, profiles: DataFrame, as_of: Column
) -> DataFrame:
    """Return an ETA that accounts for the time already spent in the current step.

    The ETA is measured from the start of the last executed step, falling back to the start of the
    run. Also reports how far `as_of` is before (`remaining_seconds`) or after (`behind_seconds`) it.
    """
    last_step = col("last_executed_step_id")
    reference_time = when(last_step.isNull(), col("start_execution_date"))
    reference_time = truncate_to_second(
        reference_time.otherwise(col("last_executed_step_date"))
    )
    planned_end = add_seconds(
        reference_time, avg_seconds_after(coalesce_zero(last_step.cast("bigint") - 1))
    )
    return (
        running.join(profiles, "job_id", "left")
        .select("job_id", planned_end.alias("planned_end"))
        .withColumn("ahead", seconds_between(as_of, "planned_end"))
        .selectExpr(
            "job_id",
            "planned_end",
            "if(ahead < 0, 0, ahead) AS remaining_seconds",
            "if(ahead > 0, 0, -ahead) AS behind_seconds",
        )
    )


def avg_seconds_after(step_id: Column, before: Column | None = None) -> Column:
    """Sum the average durations of a profile's `steps` after `step_id`.

    `before` is an optional exclusive upper bound on the step id. Returns null if no step matches.
    """

    def is_in_range(step: Column) -> Column:
        is_later = step["step_id"] > step_id
        return is_later if before is None else is_later & (step["step_id"] < before)

    return aggregate(
        F.filter("steps", is_in_range),
        lit(None).cast("bigint"),
        lambda acc, step: coalesce_zero(acc) + step["avg_duration_seconds"],
    )
