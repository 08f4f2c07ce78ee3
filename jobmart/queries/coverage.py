"""Queries that show which runs and steps are included in or excluded from the baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import coverage
from jobmart.queries.common import Source, open_history


def run_step_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total duration in seconds of the steps that start within each run."""
    steps = open_history(spark, source).bucketed_step_runs
    return coverage.run_step_totals(steps).drop("distinct_steps")


def run_step_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's executed step count and duration, with its job's defined step count."""
    return open_history(spark, source).run_step_coverage.selectExpr(
        "job_id",
        "name",
        "job_instance",
        "job_step_count",
        "executed_steps",
        "duration_seconds",
    )


def complete_runs_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the runs whose step execution count equals the job's step count."""
    return coverage.complete_runs_strict(open_history(spark, source).run_step_coverage)


def step_baselines_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return step averages over runs whose step execution count equals the job's step count."""
    history = open_history(spark, source)
    return coverage.step_baselines_strict(
        history.bucketed_step_runs, history.run_step_coverage
    )


def completeness_rule_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mart's completeness rule with the strict rule for each run."""
    return coverage.completeness_rule_diff(
        open_history(spark, source).run_step_coverage
    )


def step_attribution_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the successful steps per job that the rebuild drops or counts more than once."""
    history = open_history(spark, source, numbered=False)
    return coverage.step_attribution_audit(history.log, history.step_runs)


def incomplete_run_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing and unexpected steps of each run excluded from the baselines."""
    history = open_history(spark, source)
    return coverage.incomplete_run_gaps(
        history.job_runs, history.step_runs, history.extracts.job_steps
    )
