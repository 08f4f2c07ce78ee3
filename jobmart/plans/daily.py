"""Run the mart's daily processing cycle over an archive of captures."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from jobmart.functions.times import day_of, timestamp_lit
from jobmart.plans.rebuild import rebuild_history
from jobmart.plans.refresh import publish_captures, purge_snapshots
from jobmart.sources.extracts import Extracts
from jobmart.sources.layouts import Layout
from jobmart.sources.mart import Mart, ensure_mart

CYCLE_LOG = Layout(
    "cycle_log",
    "cycle_date date, run_count bigint, purged_rows bigint, stored_rows bigint, "
    "view_rows bigint, view_remaining_seconds bigint, LastRefresh timestamp_ntz",
    key=("cycle_date",),
    nullable=("view_remaining_seconds",),
)

_logger = logging.getLogger(__name__)


def daily_cycle(
    spark: SparkSession, extracts: Extracts, location: str, database: str | None = None
) -> DataFrame:
    """For each day in `polls`, rebuild history, purge, publish captures and read the dashboard.

    Each day uses only the log rows loaded before it began. Returns the reports for all days so far.
    A rerun resumes from the last reported day, which may have received more captures since.
    """
    mart = ensure_mart(spark, location, database)
    report_table = mart.table(CYCLE_LOG)
    latest_report = report_table.read().orderBy(desc("cycle_date")).first()
    days = sorted(
        row[0]
        for row in extracts.polls.select(day_of("polled_at")).distinct().collect()
    )

    for day in days:
        daily_extracts = extracts.replacing(
            job_history=extracts.job_history.where(
                col("loaded_at") < timestamp_lit(day)
            ),
            polls=extracts.polls.where(day_of("polled_at") == day),
        )
        if latest_report is None or day > latest_report.cycle_date:
            rebuild_history(mart, daily_extracts)
            purged_rows = _purge_and_count(mart, day)
        elif day == latest_report.cycle_date:
            purged_rows = latest_report.purged_rows
        else:
            continue
        publish_captures(mart, daily_extracts)
        report_table.merge(_build_cycle_report(mart, day, purged_rows))
        _logger.info("finished the cycle of %s", day)
    return report_table.read()


def _purge_and_count(mart: Mart, day: date) -> int:
    count_before = mart.snapshots.read().count()
    purge_snapshots(mart, day)
    return count_before - mart.snapshots.read().count()


def _build_cycle_report(mart: Mart, day: date, purged_rows: int) -> DataFrame:
    view_metrics = mart.view("current_active_jobs").agg(
        count("*").alias("view_rows"),
        F.sum("AverageDuration").alias("view_remaining_seconds"),
    )
    return view_metrics.withColumns(
        {
            "cycle_date": lit(day),
            "run_count": mart.job_runs.read().agg(count("*")).scalar(),
            "purged_rows": lit(purged_rows),
            "stored_rows": mart.snapshots.read().agg(count("*")).scalar(),
            "LastRefresh": mart.view("last_refresh").scalar(),
        }
    )
