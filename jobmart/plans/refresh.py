"""Per-minute job that writes and publishes a snapshot of running jobs and purges old snapshots.

A refresh has three steps: reserve a unique key in `refresh_keys`, write the snapshot, and add the
key to the refresh log, which makes the snapshot visible to readers.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from jobmart.functions.times import timestamp_lit, round_to_minute
from jobmart.operators import activity, captures, dashboard
from jobmart.parallel import run_in_parallel
from jobmart.sources.extracts import Extracts
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import REFRESH_KEYS, SNAPSHOTS
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import materialize, tidy


def refresh_active(mart: Mart, extracts: Extracts, clock: datetime) -> int:
    """Publish a snapshot of `job_activity` as of the given wall-clock time and return its key."""
    key = append_snapshot(mart, extracts, clock)
    log_refresh(mart, key, clock)
    return key


@tidy
def append_snapshot(mart: Mart, extracts: Extracts, clock: datetime) -> int:
    """Write estimates for running jobs as an unpublished snapshot and return its new key."""

    def compute_estimates() -> DataFrame:
        excluded_jobs = get_excluded_jobs(mart, extracts)
        profiles = mart.profiles()
        running = activity.running_jobs(
            extracts.job_activity, extracts.sessions, excluded_jobs
        )
        return materialize(
            activity.active_job_etas(running, profiles, timestamp_lit(clock))
        )

    key, estimates = run_in_parallel(
        mart.spark, lambda: _allocate_refresh_key(mart), compute_estimates
    )
    mart.snapshots.append(estimates.withColumn("RefreshKey", lit(key)))
    return key


def log_refresh(mart: Mart, key: int, clock: datetime) -> None:
    """Publish the snapshot stored under `key`, even if it is empty."""
    _publish(mart, create_literal_df(mart.spark, [(key, clock)], REFRESH_KEYS.schema))


@tidy
def publish_captures(mart: Mart, extracts: Extracts) -> None:
    """Publish one snapshot for each capture in `polls`, in a single pass.

    This is idempotent: captures keep their original keys, so a rerun publishes only the missing
    snapshots, even after a failure at any point.
    """
    pending = _allocate_capture_keys(mart, extracts.polls)
    excluded_jobs = get_excluded_jobs(mart, extracts)
    profiles = mart.profiles()
    estimates = captures.capture_estimates(
        extracts.polls, pending, excluded_jobs, profiles
    )
    mart.snapshots.append(materialize(estimates.select(SNAPSHOTS.columns)))
    _publish(mart, pending)


def backfill(mart: Mart, extracts: Extracts) -> None:
    """Publish archived captures. Raise `ValueError` if a new one predates the latest snapshot."""
    last_refresh = mart.view("last_refresh").scalar()
    new_polls = extracts.polls.join(mart.refresh_keys.read(), "polled_at", "left_anti")
    if not new_polls.where(round_to_minute("polled_at") < last_refresh).isEmpty():
        raise ValueError("some captures are older than the mart's newest snapshot")
    publish_captures(mart, extracts)


def purge_snapshots(mart: Mart, today: date) -> None:
    """Delete snapshots published before `today`, keeping the refresh log and other snapshots."""
    snapshot_keys = mart.snapshots.keys()
    refresh_log = mart.refresh_log.read()
    mart.snapshots.drop(dashboard.expired_snapshots(snapshot_keys, refresh_log, today))


def refresh_summary(mart: Mart) -> DataFrame:
    """Return the running job count, estimate count and latest ETA for each published refresh."""
    snapshots = mart.snapshots.read().groupBy("RefreshKey")
    counts = snapshots.agg(
        count("*").alias("running_count"),
        count("EstimatedCompletion").alias("estimated_count"),
        F.max("EstimatedCompletion").alias("latest_completion"),
    )
    return mart.refresh_log.read().join(counts, "RefreshKey", "left").fillna(0)


def get_excluded_jobs(mart: Mart, extracts: Extracts) -> DataFrame:
    """Return the union of the scheduler's manually maintained exclusion list and the mart's."""
    return extracts.excluded_jobs.union(mart.excluded_jobs.read()).distinct()


def _allocate_refresh_key(mart: Mart) -> int:
    key = _get_max_refresh_key(mart) + 1
    mart.refresh_keys.add_new(
        create_literal_df(mart.spark, [(key, None)], REFRESH_KEYS.schema)
    )
    return key


def _allocate_capture_keys(mart: Mart, polls: DataFrame) -> DataFrame:
    """Assign sequential keys to new captures, oldest first, and return all unpublished captures."""
    all_captures = materialize(captures.capture_sessions(polls))
    new_captures = captures.number_captures(
        all_captures.join(mart.refresh_keys.read(), "polled_at", "left_anti")
    )
    mart.refresh_keys.add_new(
        new_captures.withColumn(
            "RefreshKey", col("position") + _get_max_refresh_key(mart)
        )
    )
    keyed_captures = all_captures.join(mart.refresh_keys.read(), "polled_at")
    return materialize(
        keyed_captures.join(mart.refresh_log.read(), "RefreshKey", "left_anti")
    )


def _get_max_refresh_key(mart: Mart) -> int:
    return mart.refresh_keys.read().agg(F.max("RefreshKey")).first()[0] or 0


def _publish(mart: Mart, refreshes: DataFrame) -> None:
    mart.refresh_log.add_new(
        refreshes.withColumn("RefreshDate", round_to_minute("polled_at"))
    )
