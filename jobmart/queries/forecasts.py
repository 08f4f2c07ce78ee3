"""Queries that estimate finish times for running jobs and evaluate their accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.times import timestamp_lit
from jobmart.operators import activity, backtests
from jobmart.queries.common import CLOCK, Source, open_extracts, open_history

MORNING_DEADLINE = CLOCK.replace(hour=6, minute=0, second=0)


def open_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-progress runs from the latest scheduler session, including excluded jobs."""
    extracts = open_extracts(spark, source)
    return activity.get_open_activity(extracts.job_activity, extracts.sessions)


def running_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return currently running jobs, omitting those excluded from the dashboard."""
    return open_history(spark, source).running_jobs


def remaining_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the baseline durations of the steps after each running job's last executed step."""
    history = open_history(spark, source).of_running_jobs()
    return activity.remaining_seconds(history.running_jobs, history.profiles)


def active_job_etas(
    spark: SparkSession, source: Source, clock: datetime = CLOCK
) -> DataFrame:
    """Compute each running job's ETA from the baseline durations of its remaining steps."""
    history = open_history(spark, source).of_running_jobs()
    return activity.active_job_etas(
        history.running_jobs, history.profiles, timestamp_lit(clock)
    )


def eta_from_job_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each running job's ETA as its start time plus its average duration."""
    history = open_history(spark, source).of_running_jobs()
    return activity.eta_from_job_average(history.running_jobs, history.profiles)


def eta_progress_adjusted(
    spark: SparkSession, source: Source, clock: datetime = CLOCK
) -> DataFrame:
    """Compute each running job's ETA, adjusted for the time elapsed in its current step."""
    history = open_history(spark, source).of_running_jobs()
    return activity.eta_progress_adjusted(
        history.running_jobs, history.profiles, timestamp_lit(clock)
    )


def overdue_running_jobs(
    spark: SparkSession, source: Source, clock: datetime = CLOCK
) -> DataFrame:
    """Find running jobs whose elapsed time exceeds the p95 duration of their complete runs."""
    history = open_history(spark, source, numbered=False).of_running_jobs()
    return backtests.overdue_running_jobs(
        history.running_jobs, history.complete_job_runs, timestamp_lit(clock)
    )


def deadline_odds(
    spark: SparkSession,
    source: Source,
    clock: datetime = CLOCK,
    deadline: datetime = MORNING_DEADLINE,
) -> DataFrame:
    """Estimate each running job's probability of meeting a deadline, given its elapsed time."""
    history = open_history(spark, source, numbered=False).of_running_jobs()
    running = history.running_jobs
    runs = history.complete_job_runs
    return backtests.deadline_odds(
        running, runs, timestamp_lit(clock), timestamp_lit(deadline)
    )


def eta_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest both ETAs from every capture against actual end times, per job."""
    history = open_history(spark, source)
    return backtests.eta_backtest(history.capture_estimates, history.log)


def eta_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the change in each run's ETA between consecutive captures."""
    return backtests.eta_drift(open_history(spark, source).capture_estimates)


def walk_forward_error(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the job-average forecast, predicting each run from earlier runs only."""
    return backtests.walk_forward_error(open_history(spark, source).complete_job_runs)
