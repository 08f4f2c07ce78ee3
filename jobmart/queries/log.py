"""Queries that ingest, decode and validate the raw extracts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import audits, constraints, drilldown, log
from jobmart.plans import ingest
from jobmart.queries.common import CLOCK, Source, open_extracts, open_history
from jobmart.sources.layouts import QUARANTINE
from jobmart.sources.scratch import scratch_folder
from jobmart.sources.tables import Table


def ingest_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the nine extracts into cleaned tables and count the rows read, dropped and kept."""
    extracts = open_extracts(spark, source, verify=True)
    return ingest.ingest_sources(spark, extracts, scratch_folder(spark, "landed"))


def decode_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid, deduplicated log rows with their packed time fields decoded."""
    return log.decode_history(open_extracts(spark, source).job_history)


def history_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine log rows that cannot be decoded and return them with their rejection reasons."""
    quarantine = Table(spark, scratch_folder(spark, "landed"), QUARANTINE)
    quarantine.replace(log.history_quarantine(open_extracts(spark, source).job_history))
    packed_cols = ("run_date", "run_time", "run_duration")
    return quarantine.read().select(
        "instance_id", "job_id", "step_id", *packed_cols, "reason"
    )


def successful_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the decoded outcome row of every successful run, including runs of deleted jobs."""
    return log.successful_outcomes(open_history(spark, source).log)


def successful_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return all successful step executions before they are assigned to runs."""
    return log.successful_steps(open_history(spark, source).log)


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the unique-key and not-null violations that loading unvalidated steps would cause."""
    return constraints.find_constraint_violations(
        log.get_unvalidated_steps(open_extracts(spark, source).job_history),
        key=["job_id", "step_id", "run_date", "run_time"],
        required=["start_time", "duration_seconds"],
    )


def job_history_detail(
    spark: SparkSession, source: Source, job_id: str | None = None
) -> DataFrame:
    """Return a job's full decoded log; defaults to the job with the most rows."""
    history = open_history(spark, source)
    job_id = job_id or drilldown.get_most_frequent_job_id(
        log.deduplicate_log(history.log, "job_id")
    )
    return drilldown.job_history_detail(history.extracts.job_history, job_id)


def step_name_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each step's name."""
    return audits.step_name_versions(open_history(spark, source).log)


def activity_log_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile finished runs in the activity table against outcome rows in the log."""
    history = open_history(spark, source)
    return audits.activity_log_check(history.extracts.job_activity, history.log)


def abandoned_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs interrupted by a scheduler shutdown, with the completed work each had logged."""
    history = open_history(spark, source)
    return audits.abandoned_runs(
        history.extracts.job_activity, history.extracts.sessions, history.log
    )


def stale_jobs(
    spark: SparkSession, source: Source, clock: datetime = CLOCK, days: int = 14
) -> DataFrame:
    """Find enabled jobs with no successful run in the last `days` days, and report the reason."""
    history = open_history(spark, source)
    return audits.stale_jobs(
        history.extracts.jobs, history.log, clock - timedelta(days)
    )
