"""Queries for run and step failure patterns, errors and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import attempts, failures, sketches
from jobmart.queries.common import Source, open_extracts, open_history


def run_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all runs, including failed and cancelled ones, with steps assigned by log order."""
    return attempts.run_attempts(open_history(spark, source).log)


def restart_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Link each failed run to its restarts from an intermediate step."""
    history = open_history(spark, source)
    return attempts.restart_chains(
        attempts.run_attempts(history.log), history.extracts.jobs
    )


def failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each job's streaks of consecutive failed runs and their time to recovery."""
    return attempts.failure_streaks(open_history(spark, source).log)


def overlapping_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs that start at or before the end of an earlier run of the same job."""
    return attempts.overlapping_runs(open_history(spark, source).log)


def retry_payoff(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the success rate and cost of each step's first, second and later retries."""
    history = open_history(spark, source)
    return failures.retry_payoff(history.log, history.extracts.job_steps)


def step_failure_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Report the time lost and the most common error for steps that fail or retry."""
    return failures.step_failure_costs(open_history(spark, source).log)


def error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Group the messages of failed steps by error signature."""
    return failures.error_signatures(open_extracts(spark, source).job_history)


def approx_frequent_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent errors without keeping a count for every message."""
    return sketches.approx_frequent_errors(open_extracts(spark, source).job_history)


def reliability_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate runs, failures and run time by job category and month, with subtotals."""
    history = open_history(spark, source)
    return failures.reliability_rollup(history.log, history.extracts.jobs)
