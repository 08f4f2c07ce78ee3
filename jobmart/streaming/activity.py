"""Streaming jobs that process captures of the scheduler's activity table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions.times import HOUR, period_start
from jobmart.operators import captures
from jobmart.operators.activity import IS_OPEN
from jobmart.operators.skew import lookup
from jobmart.plans.refresh import get_excluded_jobs, publish_captures
from jobmart.sources.extracts import Extracts
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import Layout
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import Table, week_partition_filter, collect_distinct_weeks
from jobmart.streaming.feeds import Feed

_CAPTURE_SCHEMA = "polled_at timestamp_ntz, session_id bigint"
_RUN_SCHEMA = "job_id string, start_execution_date timestamp_ntz"

ACTIVITY_COPY = Layout(
    "activity_copy",
    "session_id bigint, job_id string, polled_at timestamp_ntz, "
    "start_execution_date timestamp_ntz, stop_execution_date timestamp_ntz, "
    "last_executed_step_id int, last_executed_step_date timestamp_ntz",
    key=("session_id", "job_id"),
    nullable=(
        "start_execution_date",
        "stop_execution_date",
        "last_executed_step_id",
        "last_executed_step_date",
    ),
)
OPEN_RUNS = Layout("open_runs", f"{_RUN_SCHEMA}, last_executed_step_id int")
ACTIVITY_CHANGES = Layout(
    "activity_changes",
    f"polled_at timestamp_ntz, {_RUN_SCHEMA}, change string, last_executed_step_id int",
    key=("polled_at", "job_id", "start_execution_date"),
    nullable=("last_executed_step_id",),
    weekly_by="polled_at",
)
OVERRUN_ALERTS = Layout(
    "overrun_alerts",
    f"{_RUN_SCHEMA}, alerted_at timestamp_ntz, CurrentDuration int, average_duration_seconds int",
    key=("job_id", "start_execution_date"),
    weekly_by="start_execution_date",
)
SEEN_RUNS = Layout(
    "seen_runs",
    f"hour_start timestamp_ntz, {_RUN_SCHEMA}",
    key=("hour_start", "job_id", "start_execution_date"),
    weekly_by="hour_start",
)
HOURLY_WORKLOAD = Layout(
    "hourly_workload",
    "hour_start timestamp_ntz, category_name string, runs_seen bigint, runs_begun bigint, "
    "oldest_start timestamp_ntz",
    key=("hour_start", "category_name"),
    weekly_by="hour_start",
)
UNKNOWN_CATEGORY = "(unknown job)"

_logger = logging.getLogger(__name__)


def stream_snapshots(feed: Feed, mart: Mart) -> StreamingQuery:
    """Publish one snapshot per capture, using the mart's baselines at processing time."""

    def publish_batch(batch: Extracts) -> None:
        publish_captures(mart, batch)

    return feed.start("polls", publish_batch, mart.location, "snapshots")


def stream_overrun_alerts(feed: Feed, mart: Mart, factor: float = 2) -> StreamingQuery:
    """Emit one alert per run, when it first exceeds `factor` times the job's average duration."""
    alerts_table = mart.table(OVERRUN_ALERTS)

    def write_alerts(batch: Extracts) -> None:
        sessions = materialize(captures.capture_sessions(batch.polls))
        excluded_jobs = get_excluded_jobs(mart, batch)
        profiles = mart.profiles()
        estimates = captures.capture_estimates(
            batch.polls, sessions, excluded_jobs, profiles
        )
        alerts_table.add_new(captures.first_overruns(estimates, factor))

    return feed.start("polls", write_alerts, mart.location, "overrun_alerts")


def stream_activity_upsert(feed: Feed, location: str) -> StreamingQuery:
    """Upsert the latest activity row per session and job, even if captures arrive out of order."""
    activity_table = Table(feed.spark, location, ACTIVITY_COPY)

    def upsert_batch(batch: Extracts) -> None:
        join_keys = list(ACTIVITY_COPY.key)
        existing = activity_table.read().selectExpr(
            *join_keys, "polled_at AS held_since"
        )
        incoming = captures.get_latest_activity(batch.polls).join(
            existing, join_keys, "left"
        )
        activity_table.merge(
            incoming.where("held_since IS NULL OR polled_at > held_since")
        )

    return feed.start("polls", upsert_batch, location, "activity_upsert")


def stream_activity_changes(feed: Feed, location: str) -> StreamingQuery:
    """Derive change events from consecutive captures: a run started, advanced, ended or was lost.

    The latest capture's open runs are stored for comparison with the next capture, with its
    timestamp and session as table metadata (`note`). Captures that are not newer than the stored
    one are logged and skipped.
    """
    events_table, state_table = (
        Table(feed.spark, location, layout) for layout in (ACTIVITY_CHANGES, OPEN_RUNS)
    )

    def detect_changes(batch: Extracts) -> None:
        metadata = state_table.note()
        previous_capture = create_literal_df(
            feed.spark, [metadata] if metadata else [], _CAPTURE_SCHEMA
        )
        new_captures = captures.capture_sessions(batch.polls)
        if metadata:
            is_newer = col("polled_at") > previous_capture.select("polled_at").scalar()
            if skipped_count := new_captures.where(~is_newer).count():
                _logger.warning(
                    "skipping %d captures that are not newer than %s",
                    skipped_count,
                    metadata[0],
                )
            new_captures = new_captures.where(is_newer)
        new_captures = materialize(captures.number_captures(new_captures))
        latest = new_captures.orderBy(desc("position"))
        latest = latest.selectExpr(
            "CAST(polled_at AS STRING)", "session_id", "position"
        ).first()
        if latest is None:
            return

        open_runs = materialize(captures.open_runs(batch.polls, new_captures))
        previous_runs = state_table.read().withColumn("position", lit(0))
        changes = captures.activity_changes(
            open_runs.unionByName(previous_runs, allowMissingColumns=True),
            new_captures.union(previous_capture.withColumn("position", lit(0))),
        )
        events_table.add_new(changes)
        state_table.replace(
            open_runs.where(col("position") == latest.position), note=list(latest[:2])
        )

    return feed.start("polls", detect_changes, location, "activity_changes")


def stream_hourly_workload(feed: Feed, location: str) -> StreamingQuery:
    """Count observed active runs per hour and category, long before the log reports their end.

    The runs observed in each hour are stored, and the hours affected by a micro-batch are
    recomputed, so captures may arrive out of order. Jobs missing from `jobs` are counted under
    `UNKNOWN_CATEGORY`.
    """
    runs_table, workload_table = (
        Table(feed.spark, location, layout) for layout in (SEEN_RUNS, HOURLY_WORKLOAD)
    )

    def update_workload(batch: Extracts) -> None:
        open_runs = batch.polls.where(f"{IS_OPEN} AND session_id = current_session_id")
        open_runs = open_runs.withColumn("hour_start", period_start("polled_at", HOUR))
        open_runs = materialize(open_runs.select(SEEN_RUNS.columns).distinct())
        runs_table.add_new(open_runs)
        hours = open_runs.select("hour_start").distinct()
        weeks = collect_distinct_weeks(open_runs, "hour_start")

        def read_affected_hours(table: Table) -> DataFrame:
            return lookup(
                table.scan().where(week_partition_filter(weeks)),
                hours,
                ["hour_start"],
                "left_semi",
            )

        category = coalesce("category_name", lit(UNKNOWN_CATEGORY)).alias(
            "category_name"
        )
        counts = (
            lookup(read_affected_hours(runs_table), batch.jobs, ["job_id"], "left")
            .groupBy("hour_start", category)
            .agg(
                count("*").alias("runs_seen"),
                expr("count_if(start_execution_date >= hour_start) AS runs_begun"),
                F.min("start_execution_date").alias("oldest_start"),
            )
        )
        workload_table.merge(counts, stale=read_affected_hours(workload_table))

    return feed.start("polls", update_workload, location, "hourly_workload")
