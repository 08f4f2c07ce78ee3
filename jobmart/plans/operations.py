"""Build the operations dashboard from a mart without modifying or registering anything."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper

from jobmart.functions.times import timestamp_lit
from jobmart.operators.dashboard import last_refresh, service_status
from jobmart.operators.schedules import next_due_today
from jobmart.sources.extracts import Extracts, read_sources
from jobmart.sources.layouts import EXCLUDED_JOBS, JOB_DIM, JOB_RUNS, REFRESH_LOG
from jobmart.sources.snapshots import read_snapshot
from jobmart.sources.tables import Table


class Dashboard(NamedTuple):
    """Dashboard data: one `status` row (`LastRefresh`, `scheduler_status`), repeated in `jobs`."""

    status: DataFrame
    jobs: DataFrame


def operations_dashboard(
    spark: SparkSession,
    source: str | Extracts,
    location: str,
    job_id: str | None = None,
    clock: datetime | None = None,
    service_prefix: str = "Scheduler",
) -> Dashboard:
    """Return the estimated completion, last success and next start of each non-excluded job.

    Pass `job_id` to filter to one job. Only jobs, schedules and services are read from `source`.
    """
    extracts = read_sources(spark, source) if isinstance(source, str) else source
    clock = clock or datetime.now()
    job_dim, job_runs, excluded_jobs, refresh_log = (
        Table(spark, location, layout).read()
        for layout in (JOB_DIM, JOB_RUNS, EXCLUDED_JOBS, REFRESH_LOG)
    )
    snapshot = read_snapshot(
        spark, location, refresh_log.agg(F.max("RefreshKey")).first()[0]
    )

    status_list = expr("listagg(status_desc, ',') WITHIN GROUP (ORDER BY status_desc)")
    status_columns = {
        "LastRefresh": last_refresh(refresh_log).scalar(),
        "scheduler_status": service_status(extracts.services, service_prefix)
        .agg(status_list)
        .scalar(),
    }
    successes = job_runs.where(col("end_time") <= timestamp_lit(clock)).groupBy(
        "job_id"
    )
    inputs = [
        job_dim,
        snapshot,
        successes.agg(F.max("end_time").alias("last_success_end")),
        next_due_today(extracts.job_schedules, extracts.jobs, clock),
    ]
    if job_id is not None:
        inputs = [df.where(col("job_id") == upper(lit(job_id))) for df in inputs]
    known_jobs, running_jobs, last_success, next_due = inputs
    jobs = (
        known_jobs.join(running_jobs, "job_id", "full")
        .join(excluded_jobs, "job_id", "left_anti")
        .join(last_success, "job_id", "left")
        .join(next_due, "job_id", "left")
        .selectExpr(
            "job_id",
            "coalesce(name, job_id) AS JobName",
            "RefreshKey IS NOT NULL AS is_running",
            "CurrentDuration",
            "EstimatedCompletion",
            "last_success_end",
            "next_due_today",
        )
    )
    return Dashboard(
        spark.range(1).withColumns(status_columns).drop("id"),
        jobs.withColumns(status_columns),
    )
