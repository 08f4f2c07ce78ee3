"""Reconciliation checks between the log, the activity table and the job definitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from jobmart.codes import SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import timestamp_lit, seconds_between, truncate_to_second
from jobmart.operators import ordered
from jobmart.operators.activity import IS_OPEN
from jobmart.operators.log import (
    deduplicate_log,
    deduplicate_matching_rows,
    filter_outcomes,
    filter_steps,
)
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize

_STEP_KEY = ["job_id", "step_id"]
_ACTIVITY_KEY = ["session_id", "job_id"]


def step_name_versions(log: DataFrame) -> DataFrame:
    """Return each step's name history, with one row per contiguous period under the same name."""
    name_keys = [*_STEP_KEY, "step_name"]
    name_stats = materialize(
        deduplicate_log(filter_steps(log), *name_keys, "start_time")
        .groupBy(*name_keys)
        .agg(F.min("start_time").alias("valid_from"), count("*").alias("log_rows"))
    )
    # Only the few steps with more than one name need their rows sorted.
    renamed_steps = materialize(
        name_stats.groupBy(*_STEP_KEY).count().where("count > 1")
    )
    unchanged_steps = lookup(
        name_stats, renamed_steps, _STEP_KEY, "left_anti"
    ).withColumn("version", lit(1))
    versions = _build_name_versions(
        deduplicate_matching_rows(
            filter_steps(log), renamed_steps, _STEP_KEY, "start_time", "step_name"
        )
    )
    return versions.unionByName(unchanged_steps, allowMissingColumns=True)


def activity_log_check(job_activity: DataFrame, log: DataFrame) -> DataFrame:
    """Match each finished activity row to the outcome with the same start and the closest end time.

    The outcome columns are null if the log has no matching row.
    """
    finished = job_activity.dropna(
        subset=["start_execution_date", "stop_execution_date"]
    )
    finished = finished.withColumn(
        "start_time", truncate_to_second("start_execution_date")
    )
    gap = seconds_between("end_time", "stop_execution_date")
    closest_match = F.min(
        struct(F.abs(gap), "instance_id", "run_status", gap.alias("gap_seconds"))
    )
    runs = deduplicate_log(
        filter_outcomes(log), "job_id", "start_time", "end_time", "run_status"
    )
    matches = finished.join(runs, ["job_id", "start_time"]).groupBy(*_ACTIVITY_KEY)
    return finished.join(
        matches.agg(closest_match.alias("best")), _ACTIVITY_KEY, "left"
    ).select(*_ACTIVITY_KEY, "best.instance_id", "best.run_status", "best.gap_seconds")


def abandoned_runs(
    job_activity: DataFrame, sessions: DataFrame, log: DataFrame
) -> DataFrame:
    """Return runs interrupted by a scheduler stop, with successful step totals up to the restart."""
    open_runs = job_activity.where(IS_OPEN).select(
        *_ACTIVITY_KEY, "start_execution_date"
    )
    interrupted_runs = materialize(
        lookup(open_runs, _next_session_starts(open_runs, sessions), ["session_id"])
    )

    start = col("start_time")
    is_within_run = (start >= truncate_to_second("start_execution_date")) & (
        start < col("restarted_at")
    )
    successful_steps = filter_steps(log, SUCCEEDED)
    candidate_steps = deduplicate_matching_rows(
        successful_steps, interrupted_runs, ["job_id"], "start_time", "duration_seconds"
    )
    matched_steps = lookup(
        candidate_steps, interrupted_runs, ["job_id"], condition=is_within_run
    )
    step_totals = (
        deduplicate_log(matched_steps, *_ACTIVITY_KEY, "duration_seconds")
        .groupBy(*_ACTIVITY_KEY)
        .agg(
            count("*").alias("logged_steps"),
            F.sum("duration_seconds").alias("logged_seconds"),
        )
    )
    return interrupted_runs.join(step_totals, _ACTIVITY_KEY, "left").withColumns(
        {name: coalesce_zero(name) for name in ("logged_steps", "logged_seconds")}
    )


def stale_jobs(jobs: DataFrame, log: DataFrame, since: datetime) -> DataFrame:
    """Return enabled jobs with no successful run ending at or after `since`, and the `reason`."""
    is_success = col("run_status") == SUCCEEDED
    latest_end_times = (
        filter_outcomes(log)
        .groupBy("job_id")
        .agg(
            F.max("end_time").alias("last_run_end"),
            F.max(when(is_success, col("end_time"))).alias("last_success_end"),
        )
    )
    reason = (
        when(isnull("last_run_end"), "never_ran")
        .when(col("last_run_end") >= timestamp_lit(since), "failing")
        .otherwise("idle")
    )
    return (
        jobs.where("enabled = 1")
        .join(latest_end_times, "job_id", "left")
        .where(
            isnull("last_success_end")
            | (col("last_success_end") < timestamp_lit(since))
        )
        .select(
            "job_id", "name", "last_run_end", "last_success_end", reason.alias("reason")
        )
    )


def _next_session_starts(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the next session's start time per session id, including ids not in `sessions`."""
    all_sessions = (
        activity.select("session_id").distinct().join(sessions, "session_id", "full")
    )
    session_start = when(
        isnotnull("agent_start_date"), struct("session_id", "agent_start_date")
    )
    with_next_session = ordered.with_cumulative_aggregates(
        all_sessions,
        [],
        ["session_id"],
        descending=True,
        next=ordered.cumulative_min(session_start, inclusive=False),
    )
    return with_next_session.selectExpr(
        "session_id", "next.agent_start_date AS restarted_at"
    ).dropna()


def _build_name_versions(step_log: DataFrame) -> DataFrame:
    order_cols = ["start_time", "instance_id"]
    numbered_steps = ordered.with_cumulative_aggregates(
        step_log,
        _STEP_KEY,
        order_cols,
        position=ordered.total(1),
        previous=ordered.cumulative_max(
            struct(*order_cols, "step_name"), inclusive=False
        ),
    )
    # Each name change starts a version; a sentinel after the last row closes the final version.
    is_new_version = expr("NOT (previous.step_name <=> step_name)")
    version_start = when(is_new_version, struct("position", "step_name", "start_time"))
    boundaries = (
        numbered_steps.withColumn(
            "opening", explode(array_distinct(array(version_start, lit(None))))
        )
        .groupBy(*_STEP_KEY, "opening")
        .agg(coalesce("opening.position", F.max("position") + 1).alias("position"))
    )
    versions = ordered.with_cumulative_aggregates(
        boundaries,
        _STEP_KEY,
        ["position"],
        version=ordered.total(1, inclusive=False),
        opened=ordered.cumulative_max("opening", inclusive=False),
    )
    return versions.where("opened IS NOT NULL").selectExpr(
        *_STEP_KEY,
        "CAST(version AS INT) AS version",
        "opened.step_name",
        "opened.start_time AS valid_from",
        "opening.start_time AS valid_to",
        "position - opened.position AS log_rows",
    )
