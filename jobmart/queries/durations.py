"""Queries for the distribution, trends and breakdown of job and step durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import durations, sketches
from jobmart.queries.common import Source, open_history


def duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact duration percentiles for each job and step."""
    runs, steps = open_history(spark, source).complete_runs_and_steps()
    return durations.duration_percentiles(runs, steps)


def rolling_step_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each step's 28-day rolling average duration for every day it ran."""
    history = open_history(spark, source, numbered=False)
    return durations.rolling_step_baselines(history.of_complete_runs(history.step_runs))


def duration_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find complete runs that were unusually slow or fast for their job."""
    return durations.duration_outliers(open_history(spark, source).complete_job_runs)


def duration_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rate of change in each job's duration."""
    return durations.duration_trends(
        open_history(spark, source, numbered=False).complete_job_runs
    )


def duration_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect sustained level shifts in job duration and the date of each change point."""
    return durations.duration_shifts(
        open_history(spark, source, numbered=False).complete_job_runs
    )


def bottleneck_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's top three steps by baseline duration."""
    history = open_history(spark, source)
    return durations.bottleneck_steps(
        history.step_baselines, history.extracts.job_steps
    )


def approx_step_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate step duration percentiles per job category and week."""
    history = open_history(spark, source)
    return sketches.approx_step_percentiles(history.log, history.extracts.jobs)
