"""Queries for schedules, deadlines and job concurrency."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.times import timestamp_lit
from jobmart.operators import deadlines, load, schedules, sketches
from jobmart.operators.log import deduplicate_log
from jobmart.queries.common import (
    CLOCK,
    MONTH_START,
    NEXT_WEEK_END,
    NEXT_WEEK_START,
    Source,
    open_extracts,
    open_history,
)


def within_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return log rows whose start time falls within an enabled weekly schedule for their job."""
    history = open_history(spark, source)
    packed_cols = ("run_date", "run_time")
    df = deduplicate_log(
        history.log, "job_id", "step_id", "start_time", "run_status", *packed_cols
    )
    return schedules.within_schedule(df, history.extracts.job_schedules).drop(
        *packed_cols
    )


def schedule_due_times(
    spark: SparkSession,
    source: Source,
    first: date = MONTH_START,
    last: date = NEXT_WEEK_END,
) -> DataFrame:
    """Generate each job's scheduled start times for the dates `first` through `last`."""
    extracts = open_extracts(spark, source)
    return schedules.schedule_due_times(
        extracts.job_schedules, extracts.jobs, first, last
    )


def schedule_adherence(
    spark: SparkSession,
    source: Source,
    first: date = MONTH_START,
    today: date = CLOCK.date(),
) -> DataFrame:
    """Classify each scheduled start before today as started, already running or missed."""
    due_times = schedule_due_times(spark, source, first, today - timedelta(1))
    return schedules.schedule_adherence(due_times, open_history(spark, source).log)


def planned_load(
    spark: SparkSession,
    source: Source,
    first: date = NEXT_WEEK_START,
    last: date = NEXT_WEEK_END,
) -> DataFrame:
    """Project hourly load from schedules and baseline job durations; defaults to next week."""
    due_times = schedule_due_times(spark, source, first, last)
    return load.planned_load(
        due_times, open_history(spark, source).job_baselines, first, last
    )


def chain_timetable(
    spark: SparkSession, source: Source, day: date = NEXT_WEEK_START
) -> DataFrame:
    """List a day's scheduled and launched runs, with each run's slack before its deadline."""
    history = open_history(spark, source)
    due_times = schedule_due_times(spark, source, day, day)
    return deadlines.chain_timetable(
        due_times, history.launches, history.profiles, history.extracts.job_deadlines
    )


def deadline_attainment(
    spark: SparkSession, source: Source, clock: datetime = CLOCK
) -> DataFrame:
    """Report which deadlines each job met and the delay for those it missed."""
    history = open_history(spark, source)
    return deadlines.deadline_attainment(
        history.log, history.extracts.job_deadlines, timestamp_lit(clock)
    )


def concurrency_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count concurrently running jobs by hour."""
    return load.concurrency_by_hour(open_history(spark, source).log)


def database_contention(spark: SparkSession, source: Source) -> DataFrame:
    """For each step attempt, report other jobs' steps already running on the same database."""
    history = open_history(spark, source)
    return load.database_contention(history.log, history.extracts.job_steps)


def maintenance_windows(
    spark: SparkSession, source: Source, since: datetime | None = None
) -> DataFrame:
    """Find each database's least busy weekly four-hour window, using the full log by default."""
    history = open_history(spark, source)
    return load.maintenance_windows(history.log, history.extracts.job_steps, since)


def approx_active_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active job counts per day and over trailing one- and four-week windows."""
    return sketches.approx_active_jobs(open_history(spark, source).log)
