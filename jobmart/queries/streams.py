"""Queries that run a streaming job over an entire extract and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmart.queries.common import (
    create_mart_with_baselines,
    create_temp_mart,
    open_history,
)
from jobmart.sources.layouts import HISTORY_LOG, QUARANTINE, Layout
from jobmart.sources.scratch import scratch_folder
from jobmart.sources.tables import Table
from jobmart.streaming import activity, failures, history
from jobmart.streaming.feeds import Feed


def stream_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Publish one ETA snapshot for each capture of scheduler activity."""
    mart = create_mart_with_baselines(spark, open_history(spark, source))
    activity.stream_snapshots(Feed(spark, source), mart).awaitTermination()
    return mart.snapshots.read()


def stream_overrun_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Emit one alert per run, at the first capture where it reaches twice its baseline duration."""
    mart = create_mart_with_baselines(spark, open_history(spark, source))
    activity.stream_overrun_alerts(Feed(spark, source), mart).awaitTermination()
    return mart.table(activity.OVERRUN_ALERTS).read()


def stream_activity_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert captures into a replica of the scheduler's activity table."""
    return _run_stream_to_completion(spark, source, activity.stream_activity_upsert)(
        activity.ACTIVITY_COPY
    )


def stream_activity_changes(spark: SparkSession, source: str) -> DataFrame:
    """Derive run change events (started, advanced, ended or lost) from consecutive captures."""
    return _run_stream_to_completion(spark, source, activity.stream_activity_changes)(
        activity.ACTIVITY_CHANGES
    )


def stream_hourly_workload(spark: SparkSession, source: str) -> DataFrame:
    """Count the active runs observed in captures, per hour and job category."""
    return _run_stream_to_completion(spark, source, activity.stream_hourly_workload)(
        activity.HOURLY_WORKLOAD
    )


def stream_history_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the log as a stream and return a daily delivery report."""
    read_table = _run_stream_to_completion(spark, source, history.stream_history_ingest)
    return history.delivery_report(read_table(HISTORY_LOG), read_table(QUARANTINE))


def stream_run_assembly(spark: SparkSession, source: str) -> DataFrame:
    """Assemble successful runs from step and outcome rows that may arrive out of order."""
    return _run_stream_to_completion(spark, source, history.stream_run_assembly)(
        history.ASSEMBLED_RUNS
    )


def stream_step_baselines(spark: SparkSession, source: str) -> DataFrame:
    """Update the step baselines as new log rows arrive."""
    mart = create_temp_mart(spark)
    history.stream_step_baselines(Feed(spark, source), mart).awaitTermination()
    return mart.step_baselines.read()


def stream_failure_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each job category's failure rate over a one-hour window sliding every 15 minutes."""
    return _run_stream_to_completion(spark, source, failures.stream_failure_rates)(
        failures.FAILURE_RATES
    )


def stream_failure_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Group each job's closely spaced failures and retries into incidents."""
    return _run_stream_to_completion(spark, source, failures.stream_failure_bursts)(
        failures.FAILURE_BURSTS
    )


def _run_stream_to_completion(
    spark: SparkSession, source: str, job: Callable[[Feed, str], StreamingQuery]
) -> Callable[[Layout], DataFrame]:
    """Run a job over all available files and return a function that reads its output tables."""
    location = scratch_folder(spark, "stream")
    job(Feed(spark, source), location).awaitTermination()
    return lambda layout: Table(spark, location, layout).read()
