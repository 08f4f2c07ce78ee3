"""Queries that install, load, archive and export the history tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from jobmart.operators import drilldown
from jobmart.operators import history as stages
from jobmart.plans import export, rebuild, retention
from jobmart.queries.common import Source, create_temp_mart, open_extracts, open_history
from jobmart.sources import layouts
from jobmart.sources.layouts import Layout
from jobmart.sources.mart import ensure_mart
from jobmart.sources.scratch import scratch_folder
from jobmart.sources.tables import Table


def install_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Install a mart, load its jobs and exclusions, reinstall it, and list its nine tables."""
    history = open_history(spark, source)
    mart = create_temp_mart(spark)
    mart.job_dim.replace(history.job_dim)
    mart.excluded_jobs.replace(history.extracts.excluded_jobs)

    def describe_table(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(
            lit(name).alias("table_name"),
            lit(len(rows.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    tables = ensure_mart(spark, mart.location, mart.database).public_tables
    return reduce(
        DataFrame.union,
        (describe_table(t.layout.name, spark.table(t.sql_name)) for t in tables),
    )


def rebuild_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild all six history tables from the full log and summarise them per job."""
    mart = create_temp_mart(spark)
    rebuild.rebuild_history(mart, open_extracts(spark, source))
    return rebuild.history_summary(mart)


def job_dim(spark: SparkSession, source: Source) -> DataFrame:
    """Load the job dimension: every job that has steps, with its step count."""
    return _load(layouts.JOB_DIM, open_history(spark, source).job_dim)


def job_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Load the run table with each job's successful runs, numbered chronologically."""
    return _load(
        layouts.JOB_RUNS, open_history(spark, source).for_one_reader("job_runs")
    )


def step_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Load the step table, assigning each successful step to every run spanning its start time."""
    return _load(
        layouts.STEP_RUNS, open_history(spark, source).for_one_reader("step_runs")
    )


def completed_step_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct successful steps in each run."""
    return stages.completed_step_counts(open_history(spark, source).step_runs).drop(
        "week"
    )


def complete_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Load the runs whose count of distinct successful steps equals the job's step count."""
    return _load(
        layouts.COMPLETE_RUNS,
        open_history(spark, source).for_one_reader("complete_runs"),
    )


def step_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Load each step's baseline duration, averaged over its job's complete runs."""
    return _load(layouts.STEP_BASELINES, open_history(spark, source).step_baselines)


def job_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Load each job's baseline duration and retry count, averaged over its complete runs."""
    return _load(layouts.JOB_BASELINES, open_history(spark, source).job_baselines)


def job_drilldown(
    spark: SparkSession,
    source: Source,
    job_id: str | None = None,
    stage: str = "step_runs",
    by: tuple[str, ...] = ("start_time", "job_instance", "step_id"),
    descending: bool = True,
) -> DataFrame:
    """Return a job's sorted rows from a history stage; defaults to the job with the most rows."""
    history = open_history(spark, source)
    df = getattr(history.of_job(job_id) if job_id else history, stage).drop("week")
    return drilldown.job_drilldown(
        df, job_id or drilldown.get_most_frequent_job_id(df), by, descending
    )


def history_retention(
    spark: SparkSession, source: Source, before: date = date(2024, 3, 1)
) -> DataFrame:
    """Store the log, archive its old rows, and map old run numbers to the new ones."""
    history = open_history(spark, source)
    mart = create_temp_mart(spark)
    mart.job_dim.replace(history.job_dim)
    retention.store_log(mart, history.extracts.job_history)
    retention.archive_history(mart, before)
    return retention.run_number_map(mart)


def history_report_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the history as a denormalised dataset partitioned by day, and read it back."""
    export_path = scratch_folder(spark, "export")
    export.export_history(open_history(spark, source), export_path)
    return export.read_export(spark, export_path)


def _load(layout: Layout, rows: DataFrame) -> DataFrame:
    table = Table(rows.sparkSession, scratch_folder(rows.sparkSession, "mart"), layout)
    table.replace(rows)
    return table.read()
