"""Reconstruct runs of every status from the log's write order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, max_by, min_by, struct, when

from jobmart.codes import (
    CANCELLED,
    FAILED,
    IN_PROGRESS,
    OUTCOME_STEP_ID,
    RETRIED,
    SUCCEEDED,
)
from jobmart.functions.times import seconds_between
from jobmart.operators import ordered
from jobmart.operators.log import deduplicate_log, filter_outcomes
from jobmart.operators.skew import lookup


def with_run_ids(log: DataFrame) -> DataFrame:
    """Return deduplicated log rows that belong to a run, with its outcome row's id as `run_id`.

    A run's outcome is written after its steps, so each step is assigned to its job's next outcome.
    A step that started before that run is dropped: its own run was interrupted and has no outcome.
    """
    filtered_log = log.where(
        f"step_id = {OUTCOME_STEP_ID} OR step_id > {OUTCOME_STEP_ID} AND run_status != {IN_PROGRESS}"
    )
    outcome = when(
        col("step_id") == OUTCOME_STEP_ID, struct("instance_id", "start_time")
    )
    with_run = ordered.with_cumulative_aggregates(
        deduplicate_log(
            filtered_log, "job_id", "step_id", "run_status", "start_time", "end_time"
        ),
        ["job_id"],
        ["instance_id"],
        descending=True,
        run=ordered.cumulative_min(outcome),
    )
    with_run = with_run.where("start_time >= run.start_time")
    return with_run.withColumn("run_id", col("run.instance_id")).drop("run")


def run_attempts(log: DataFrame) -> DataFrame:
    """Return every run, even if failed or cancelled, with its first step, retries and failed step."""
    outcome_filter = f"FILTER (WHERE step_id = {OUTCOME_STEP_ID})"
    is_step = f"step_id > {OUTCOME_STEP_ID}"
    is_failure = f"{is_step} AND run_status = {FAILED}"
    return (
        with_run_ids(log)
        .groupBy("run_id", "job_id")
        .agg(
            expr(f"max(start_time) {outcome_filter} AS start_time"),
            expr(f"max(end_time) {outcome_filter} AS end_time"),
            expr(f"max(run_status) {outcome_filter} AS run_status"),
            expr(f"count_if({is_step}) AS step_rows"),
            expr(f"count_if({is_step} AND run_status = {RETRIED}) AS retry_rows"),
            expr(
                f"min_by(step_id, instance_id) FILTER (WHERE {is_step}) AS first_step_id"
            ),
            expr(
                f"max_by(step_id, instance_id) FILTER (WHERE {is_failure}) AS failed_step_id"
            ),
        )
        .withColumnRenamed("run_id", "instance_id")
    )


def restart_chains(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Group a failed or cancelled run and its restarts from an intermediate step into one chain.

    A new chain begins when a run is not a restart, or the previous run was neither failed nor
    cancelled. The latest run of each of those two kinds identifies the chain in a single pass.
    """
    run_id = col("instance_id")
    is_restart = expr("(first_step_id > start_step_id) IS TRUE")
    is_failed_or_cancelled = col("run_status").isin(FAILED, CANCELLED)
    with_chain_keys = ordered.with_cumulative_aggregates(
        lookup(attempts, jobs.select("job_id", "start_step_id"), ["job_id"]),
        ["job_id"],
        ["instance_id"],
        fresh_start=ordered.cumulative_max(when(~is_restart, run_id)),
        unbroken_before=ordered.cumulative_max(
            when(~is_failed_or_cancelled, run_id), inclusive=False
        ),
    )
    chains = with_chain_keys.groupBy("job_id", "fresh_start", "unbroken_before").agg(
        F.min(run_id).alias("first_instance_id"),
        min_by("start_time", run_id).alias("start_time"),
        max_by("end_time", run_id).alias("end_time"),
        count("*").alias("attempts"),
        F.sum(seconds_between("start_time", "end_time")).alias("worked_seconds"),
        max_by("run_status", run_id).alias("final_status"),
    )
    metric_columns = (
        "start_time",
        "end_time",
        "attempts",
        "worked_seconds",
        "final_status",
    )
    return chains.where("attempts > 1").select(
        "first_instance_id", "job_id", *metric_columns
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed runs and their time to recovery.

    Failures are grouped into streaks by their next successful run.
    """
    sort_keys = ["start_time", "instance_id"]
    run = struct(*sort_keys, "end_time")
    with_recovery = ordered.with_cumulative_aggregates(
        deduplicate_log(
            filter_outcomes(log, FAILED, SUCCEEDED),
            "job_id",
            "start_time",
            "end_time",
            "run_status",
        ),
        ["job_id"],
        sort_keys,
        descending=True,
        recovery=ordered.cumulative_min(when(col("run_status") == SUCCEEDED, run)),
    )
    return (
        with_recovery.where(col("run_status") == FAILED)
        .groupBy("job_id", "recovery")
        .agg(F.min(run).alias("first"), count("*").alias("failures"))
        .select(
            col("first.instance_id").alias("first_instance_id"),
            "job_id",
            col("first.end_time").alias("failed_at"),
            "failures",
            col("recovery.end_time").alias("recovered_at"),
            seconds_between("first.end_time", "recovery.end_time").alias(
                "recovery_seconds"
            ),
        )
    )


def overlapping_runs(log: DataFrame) -> DataFrame:
    """Return runs that start at or before the end of an earlier run of the same job.

    The history may attribute the steps of these runs to two runs. Each row includes the earlier
    run that ends last and the overlap in seconds.
    """
    with_earlier = ordered.with_cumulative_aggregates(
        deduplicate_log(filter_outcomes(log), "job_id", "start_time", "end_time"),
        ["job_id"],
        ["start_time", "instance_id"],
        earlier=ordered.cumulative_max(
            struct("end_time", "instance_id"), inclusive=False
        ),
    )
    overlap_seconds = seconds_between(
        "start_time", least("end_time", "earlier.end_time")
    )
    return with_earlier.where("earlier.end_time >= start_time").select(
        "instance_id",
        "job_id",
        "start_time",
        col("earlier.instance_id").alias("earlier_instance_id"),
        overlap_seconds.alias("overlap_seconds"),
    )
