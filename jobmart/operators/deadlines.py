"""Daily job completion deadlines: historical attainment and projected slack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    transform,
    when,
)

from jobmart.codes import SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.packed import is_valid_time, unpack_seconds
from jobmart.functions.times import DAY, add_seconds, seconds_between, to_seconds
from jobmart.operators import graphs, ordered
from jobmart.operators.launches import build_launch_delay_edges
from jobmart.operators.log import deduplicate_log, filter_outcomes
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize_all


def with_deadline(df: DataFrame, job_deadlines: DataFrame, time_col: str) -> DataFrame:
    """Add the job's first `deadline` at or after `time_col`, or null if it has no valid deadline.

    Deadlines recur daily, so each job's array has at most one entry per second of the day.
    """
    valid_deadlines = job_deadlines.where(is_valid_time("deadline_time"))
    daily_deadlines = valid_deadlines.groupBy("job_id").agg(
        collect_set(unpack_seconds("deadline_time")).alias("_at")
    )
    offsets = transform(
        "_at", lambda second: pmod(second - to_seconds(time_col), lit(DAY))
    )
    joined = lookup(df, daily_deadlines, ["job_id"], "left")
    return joined.withColumn(
        "deadline", add_seconds(time_col, array_min(offsets))
    ).drop("_at")


def deadline_attainment(
    log: DataFrame, job_deadlines: DataFrame, as_of: Column
) -> DataFrame:
    """Classify each past deadline that had runs as 'met', 'late' or 'undelivered'.

    Each finished run is assigned to the first deadline at or after its start. The delivery time is
    the earliest end of a successful run assigned to that deadline or any later one.
    """
    finished_runs = filter_outcomes(log).where(col("end_time") <= as_of)
    runs = deduplicate_log(
        finished_runs, "job_id", "start_time", "end_time", "run_status"
    )
    first_success_end = F.min(when(col("run_status") == SUCCEEDED, col("end_time")))
    deadlines = (
        with_deadline(runs, job_deadlines, "start_time")
        .groupBy("job_id", "deadline")
        .agg(count("*").alias("runs"), first_success_end.alias("success"))
        .dropna(subset="deadline")
    )
    deliveries = ordered.with_cumulative_aggregates(
        deadlines,
        ["job_id"],
        ["deadline"],
        descending=True,
        delivered_at=ordered.cumulative_min("success"),
    )
    delay = seconds_between("deadline", "delivered_at")
    return deliveries.where(col("deadline") <= as_of).select(
        "job_id",
        "deadline",
        "runs",
        "delivered_at",
        when(delay <= 0, "met")
        .when(delay > 0, "late")
        .otherwise("undelivered")
        .alias("verdict"),
        when(delay < 0, 0).otherwise(delay).alias("late_seconds"),
    )


def chain_timetable(
    due_times: DataFrame,
    launches: DataFrame,
    profiles: DataFrame,
    job_deadlines: DataFrame,
) -> DataFrame:
    """Return one row per due time and triggered job, with its expected start, end and slack.

    A launched job starts after the shortest expected delay on any path. Jobs without a baseline
    count as zero duration. The deadline is the first at or after the due time, and `slack_seconds`
    is negative if the job would be late.
    """
    due_times, profiles = materialize_all(due_times, profiles)
    roots = due_times.selectExpr(
        "job_id AS origin", "job_id AS node", "0 AS cost"
    ).distinct()
    chains = graphs.shortest_paths(
        roots, build_launch_delay_edges(launches, profiles, lit(0))
    )
    avg_durations = profiles.selectExpr("job_id", "average_duration_seconds AS seconds")
    chains = lookup(
        chains.toDF("root_job_id", "job_id", "wait"), avg_durations, ["job_id"], "left"
    )
    root_starts = due_times.selectExpr("job_id AS root_job_id", "due_time")
    runs = lookup(root_starts, chains, ["root_job_id"])
    end_time = add_seconds("due_time", col("wait") + coalesce_zero("seconds"))
    return with_deadline(runs, job_deadlines, "due_time").select(
        "root_job_id",
        "due_time",
        "job_id",
        add_seconds("due_time", "wait").alias("start_time"),
        end_time.alias("end_time"),
        isnotnull("seconds").alias("has_baseline"),
        "deadline",
        seconds_between(end_time, "deadline").alias("slack_seconds"),
    )
