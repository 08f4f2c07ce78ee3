"""Operators on activity table captures. A capture is the set of `polls` rows with one `polled_at`.

Every operator here processes any number of captures in a single query plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    when,
)

from jobmart.operators import ordered
from jobmart.operators.activity import IS_OPEN, with_estimates
from jobmart.operators.skew import lookup

OBSERVED_RUN_KEY = ["job_id", "start_execution_date"]


def capture_sessions(polls: DataFrame) -> DataFrame:
    """Return one row per capture: `polled_at` and the `session_id` current at that time."""
    return polls.groupBy("polled_at").agg(
        F.max("current_session_id").alias("session_id")
    )


def number_captures(captures: DataFrame) -> DataFrame:
    """Add `position`, a 1-based row number ordered by `polled_at`."""
    return ordered.with_cumulative_aggregates(
        captures, [], ["polled_at"], position=ordered.total(1)
    )


def open_runs(polls: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the distinct open runs in each given capture's session, with the capture's columns."""
    join_keys = ["polled_at", "session_id"]
    open_activity = polls.where(IS_OPEN).select(
        *join_keys, *OBSERVED_RUN_KEY, "last_executed_step_id"
    )
    return lookup(open_activity, captures, join_keys).distinct()


def capture_estimates(
    polls: DataFrame, captures: DataFrame, excluded_jobs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per given capture and running job, with estimates as of `polled_at`."""
    running_jobs = open_runs(polls, captures).join(excluded_jobs, "job_id", "left_anti")
    return with_estimates(running_jobs, profiles, col("polled_at"))


def first_overruns(estimates: DataFrame, factor: float) -> DataFrame:
    """Return the first capture where each run exceeded `factor` times its job's mean duration."""
    threshold = col("average_duration_seconds") * float(factor)
    return (
        estimates.where(col("CurrentDuration") > threshold)
        .groupBy(*OBSERVED_RUN_KEY)
        .agg(
            F.min("polled_at").alias("alerted_at"),
            min_by("CurrentDuration", "polled_at").alias("CurrentDuration"),
            F.min("average_duration_seconds").alias("average_duration_seconds"),
        )
    )


def get_latest_activity(polls: DataFrame) -> DataFrame:
    """Return the latest captured row per session and job; its nulls overwrite earlier values."""
    value_cols = [
        c
        for c in polls.columns
        if c not in ("session_id", "job_id", "current_session_id")
    ]
    latest_values = (max_by(name, "polled_at").alias(name) for name in value_cols)
    return polls.groupBy("session_id", "job_id").agg(*latest_values)


def activity_changes(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Classify run changes between consecutive captures as started, advanced, ended or lost.

    `captures` is numbered by `position`, and `runs` holds their open runs. Position 0, if present,
    only provides the initial state. A run that disappears on a session change is lost, not ended.
    """
    current_state = runs.selectExpr(
        "position", *OBSERVED_RUN_KEY, "struct(last_executed_step_id AS id) AS now"
    )
    previous_state = current_state.selectExpr(
        "position + 1 AS position", *OBSERVED_RUN_KEY, "now AS before"
    )
    changed_runs = current_state.join(
        previous_state, ["position", *OBSERVED_RUN_KEY], "full"
    ).where("NOT (now <=> before)")

    previous_sessions = captures.selectExpr(
        "position + 1 AS position", "session_id AS earlier_session"
    )
    capture_transitions = captures.where("position > 0").join(
        previous_sessions, "position", "left"
    )
    change_type = (
        when(isnull("before"), "started")
        .when(isnotnull("now"), "advanced")
        .when(expr("session_id = earlier_session"), "ended")
        .otherwise("lost")
    )
    return lookup(changed_runs, capture_transitions, ["position"]).select(
        "polled_at",
        *OBSERVED_RUN_KEY,
        change_type.alias("change"),
        coalesce("now", "before")["id"].alias("last_executed_step_id"),
    )
