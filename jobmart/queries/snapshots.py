"""Queries for snapshot publishing, dashboard views and snapshot retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import activity, dashboard
from jobmart.plans import daily, operations, rebuild, refresh
from jobmart.plans.history import History
from jobmart.queries.common import (
    CLOCK,
    Source,
    create_mart_with_baselines,
    create_temp_mart,
    open_extracts,
    open_history,
)
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import scratch_folder

# Housekeeping jobs to exclude from the dashboard.
HOUSEKEEPING_JOB_NAMES = (
    "Queue Health Sweep",
    "Log Trim Nightly",
    "Baseline Rebuild",
    "Retired Watcher",
)
DASHBOARD_CLOCK = CLOCK + timedelta(minutes=10, seconds=25)


def refresh_active(
    spark: SparkSession,
    source: Source,
    clocks: Sequence[datetime] = (CLOCK, CLOCK + timedelta(seconds=70)),
) -> DataFrame:
    """Publish a snapshot of running jobs at each time in `clocks` and return all snapshot rows."""
    history = open_history(spark, source)
    mart = create_mart_with_baselines(spark, history)
    for clock in clocks:
        refresh.refresh_active(mart, history.extracts, clock)
    return mart.snapshots.read().join(mart.refresh_log.read(), "RefreshKey")


def backfill_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill snapshots for all archived captures in one job and summarise each refresh."""
    return refresh.refresh_summary(
        _create_backfilled_mart(spark, open_history(spark, source))
    )


def current_active_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main dashboard view: the latest published snapshot with job names."""
    history = open_history(spark, source)
    mart = _create_backfilled_mart(spark, history)
    mart.job_dim.replace(history.job_dim)
    return mart.view("current_active_jobs")


def last_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all captures and return the dashboard's last refresh time. Requires no baselines."""
    mart = create_temp_mart(spark)
    refresh.publish_captures(mart, open_extracts(spark, source))
    return mart.view("last_refresh")


def service_status(
    spark: SparkSession, source: Source, prefix: str = "Scheduler"
) -> DataFrame:
    """Return the state of each scheduler service for the dashboard's status indicator."""
    return dashboard.service_status(open_extracts(spark, source).services, prefix)


def operations_dashboard(
    spark: SparkSession,
    source: Source,
    clock: datetime = DASHBOARD_CLOCK,
    job_id: str | None = None,
) -> DataFrame:
    """Load and refresh a mart, then return each job's ETA, last success and next start time."""
    extracts = open_extracts(spark, source)
    mart = create_temp_mart(spark)
    rebuild.rebuild_history(mart, extracts)
    mart.excluded_jobs.replace(extracts.excluded_jobs)
    refresh.refresh_active(mart, extracts, clock)
    return operations.operations_dashboard(
        spark, extracts, mart.location, job_id, clock
    ).jobs


def expired_snapshots(
    spark: SparkSession, source: Source, today: date = CLOCK.date()
) -> DataFrame:
    """Return the snapshot rows eligible for purging as of `today`."""
    mart = _create_backfilled_mart(spark, open_history(spark, source))
    return dashboard.expired_snapshots(
        mart.snapshots.read(), mart.refresh_log.read(), today
    )


def exclusions_by_name(
    spark: SparkSession, source: Source, names: Sequence[str] = HOUSEKEEPING_JOB_NAMES
) -> DataFrame:
    """Reload the mart's dashboard exclusion table from a list of job names."""
    exclusion_table = create_temp_mart(spark).excluded_jobs
    exclusion_table.replace(
        activity.exclusions_by_name(open_extracts(spark, source).jobs, names)
    )
    return exclusion_table.read()


def daily_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Run a mart's daily cycle for every capture date and report each end-of-day state."""
    return daily.daily_cycle(
        spark, open_extracts(spark, source), scratch_folder(spark, "mart")
    )


def _create_backfilled_mart(spark: SparkSession, history: History) -> Mart:
    mart = create_mart_with_baselines(spark, history)
    refresh.backfill(mart, history.extracts)
    return mart
