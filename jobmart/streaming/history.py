"""Streaming jobs that ingest the history log, assemble its runs and update the baselines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from jobmart.codes import SUCCEEDED
from jobmart.functions.times import HOUR, add_seconds, day_of
from jobmart.operators import baselines, history
from jobmart.operators.log import decode, deduplicate_repeated_ids
from jobmart.operators.skew import lookup
from jobmart.plans.ingest import land_log
from jobmart.plans.merge import replace_baselines
from jobmart.plans.run_weeks import LogIndex
from jobmart.sources.extracts import Extracts
from jobmart.sources.layouts import HISTORY_ARCHIVE, HISTORY_LOG, QUARANTINE, Layout
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import Table, week_partition_filter, collect_distinct_weeks
from jobmart.streaming.feeds import Feed

ASSEMBLY_LOG = Layout(
    "assembly_log",
    "instance_id bigint, job_id string, step_id int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, duration_seconds int, run_status int, retries_attempted int",
    key=("instance_id",),
    weekly_by="end_time",
)
ASSEMBLED_RUNS = Layout(
    "assembled_runs",
    "instance_id bigint, job_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "step_rows bigint, step_execution_count int, step_seconds bigint, is_complete boolean",
    key=("instance_id",),
    weekly_by="end_time",
)
BASELINE_LOG = replace(ASSEMBLY_LOG, name="baseline_log")
BASELINE_TOTALS = Layout(
    "baseline_totals",
    "job_id string, run_week timestamp_ntz, step_count int, step_id int, executions bigint, "
    "seconds bigint, retries bigint",
    key=("job_id", "run_week", "step_count", "step_id"),
    weekly_by="run_week",
)


def stream_history_ingest(feed: Feed, location: str) -> StreamingQuery:
    """Ingest each log row exactly once, into the history log or the quarantine with a reason."""
    tables = [
        Table(feed.spark, location, layout)
        for layout in (HISTORY_LOG, QUARANTINE, HISTORY_ARCHIVE)
    ]

    def ingest_batch(batch: Extracts) -> None:
        land_log(batch.job_history, *tables)

    return feed.start("job_history", ingest_batch, location, "history_ingest")


def delivery_report(
    history_log: DataFrame, quarantine: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Return stored, quarantined and late row counts and total stored duration per load date."""
    rows = history_log.unionByName(
        quarantine.select("loaded_at"), allowMissingColumns=True
    )
    return rows.groupBy(day_of("loaded_at").alias("load_date")).agg(
        count("end_time").alias("stored_rows"),
        count_if(isnull("end_time")).alias("quarantined_rows"),
        count_if(col("loaded_at") > add_seconds("end_time", late_after_seconds)).alias(
            "late_rows"
        ),
        expr("coalesce(sum(duration_seconds), 0) AS stored_seconds"),
    )


def stream_run_assembly(feed: Feed, location: str) -> StreamingQuery:
    """Maintain one row per successful run, aggregating the steps received so far in any order."""
    log_table, runs_table = (
        Table(feed.spark, location, layout) for layout in (ASSEMBLY_LOG, ASSEMBLED_RUNS)
    )

    def assemble_runs(batch: Extracts) -> None:
        _, log = _store_successful_rows(batch, log_table, location)
        job_dim = history.job_dim(batch.jobs, batch.job_steps)
        runs_table.merge(
            history.assembled_runs(log, materialize(history.known_runs(log, job_dim)))
        )

    return feed.start("job_history", assemble_runs, location, "run_assembly")


def stream_step_baselines(feed: Feed, mart: Mart) -> StreamingQuery:
    """Update the mart's baselines incrementally, so estimates don't wait for the next rebuild.

    A late row can make a run complete or incomplete, so a running mean would be incorrect. Totals
    are stored per job and week instead, and the weeks a micro-batch can affect are reaggregated.
    """
    log_table = mart.table(BASELINE_LOG)
    totals_table = mart.table(BASELINE_TOTALS)

    def update_baselines(batch: Extracts) -> None:
        run_weeks, log = _store_successful_rows(batch, log_table, mart.location)
        stale_totals = totals_table.scan().where(
            week_partition_filter(collect_distinct_weeks(run_weeks, "run_week"))
        )
        stale_totals = lookup(
            stale_totals,
            run_weeks.toDF("job_id", "week"),
            ["job_id", "week"],
            "left_semi",
        )
        totals_table.merge(baselines.weekly_totals(log), stale_totals)
        affected_jobs = run_weeks.select("job_id").distinct()
        job_totals = totals_table.read().join(affected_jobs, "job_id", "left_semi")
        job_dim = history.job_dim(batch.jobs, batch.job_steps)
        replace_baselines(
            mart, affected_jobs, baselines.complete_run_means(job_totals, job_dim)
        )

    return feed.start("job_history", update_baselines, mart.location, "step_baselines")


def _store_successful_rows(
    batch: Extracts, log_table: Table, location: str
) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's successful rows; return the affected run weeks and all their rows."""
    successful_rows = decode(batch.job_history).where(col("run_status") == SUCCEEDED)
    log_table.add_new(
        deduplicate_repeated_ids(successful_rows.select(log_table.layout.columns))
    )
    index = LogIndex(log_table, location)
    index.add(successful_rows)
    run_weeks = materialize(index.affected_by(successful_rows).distinct())
    return run_weeks, index.rows_of(run_weeks)
