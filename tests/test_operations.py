"""Tests for scheduler table extraction, mart reconciliation and the operations dashboard."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, current_date, lower

from jobmart.plans.collect import collect_tables
from jobmart.plans.history import History
from jobmart.plans.ingest import read_landed_sources
from jobmart.plans.operations import operations_dashboard
from jobmart.plans.reconcile import reconcile_marts
from jobmart.plans.refresh import refresh_active
from jobmart.sources.extracts import SchemaMismatch
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import HISTORY_TABLES, Layout
from jobmart.sources.tables import Table
from tests.comparing import assert_df_equal, rows_of
from tests.worked_case import AS_OF_TIME, TABLES, at


def test_extraction_widens_types_and_retains_rows_purged_from_source(
    spark, worked, tmp_path
):
    source_columns = {
        "instance_id": col("instance_id").cast("tinyint"),
        "job_id": lower("job_id"),
    }
    log_df = worked.extracts.job_history.withColumns(source_columns).drop("loaded_at")
    tables = {
        name: getattr(worked.extracts, name)
        for name in ("jobs", "job_steps", "sessions")
    }
    for id_filter, loaded_at in ("BETWEEN 2 AND 12", at(1, 0)), (
        "NOT BETWEEN 2 AND 9",
        at(2, 0),
    ):
        source_tables = tables | {
            "job_history": log_df.where(f"instance_id {id_filter}")
        }
        collect_tables(spark, source_tables, str(tmp_path), loaded_at)

    landed_extracts = read_landed_sources(spark, str(tmp_path))
    expected_load_times = [(n, at(1 if 2 <= n <= 12 else 2, 0)) for n in range(1, 21)]
    assert (
        rows_of(landed_extracts.job_history, "instance_id", "loaded_at")
        == expected_load_times
    )
    assert_df_equal(History(landed_extracts).job_baselines, worked.job_baselines)


@pytest.mark.parametrize(
    "fault", ["1 AS other", "3000000000 AS run_time", "0.5 AS run_time"]
)
def test_schema_mismatch_fails_extraction_before_writing(
    spark, worked, tmp_path, fault
):
    log_df = worked.extracts.job_history.drop("run_time").selectExpr("*", fault)
    with pytest.raises(SchemaMismatch, match="run_time"):
        collect_tables(
            spark, {"jobs": worked.extracts.jobs, "job_history": log_df}, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_reconciles_marts_by_key(spark, tmp_path):
    def write_mart(name, **rows_by_table):
        for layout in HISTORY_TABLES:
            table = Table(spark, str(tmp_path / name), layout)
            df = create_literal_df(
                spark, rows_by_table.get(layout.name, []), layout.schema
            )
            table.replace(df.withColumn("week", current_date()))
        return str(tmp_path / name)

    left_baselines = [("A", 1, 1, 10), ("A", 2, 1, 10), ("A", 3, 1, 10)]
    left_path = write_mart(
        "left", step_baselines=left_baselines, complete_runs=[("A", 1)]
    )
    right_baselines = [("a", 1, 1, 10), ("A", 2, 2, 11), ("B", 1, 1, 10)]
    right_path = write_mart(
        "right", step_baselines=right_baselines, complete_runs=[("A", 1)]
    )
    assert rows_of(reconcile_marts(spark, left_path, right_path)) == [
        ("complete_runs", "A", 0, 0, 0, 1, ""),
        ("step_baselines", "A", 1, 0, 1, 1, "avg_duration_seconds,count"),
        ("step_baselines", "B", 0, 1, 0, 0, ""),
    ]

    with pytest.raises(SchemaMismatch, match="there is no table"):
        reconcile_marts(spark, left_path, str(tmp_path / "nowhere"))
    Table(spark, right_path, Layout("job_dim", "job_id string")).replace(
        spark.sql("SELECT 'A' job_id")
    )
    with pytest.raises(SchemaMismatch, match="name should be string but is missing"):
        reconcile_marts(spark, left_path, right_path)


def test_dashboard_reports_status_without_jobs_and_is_read_only(
    spark, mart, worked, extracts_of, tmp_path
):
    every_20_seconds = dict(freq_subday_type=2, freq_subday_interval=20)
    extracts = extracts_of(
        **TABLES,
        job_schedules=[
            dict(schedule_id=1, job_id="a", **every_20_seconds),
            dict(schedule_id=2, job_id="B", active_end_time=120039, **every_20_seconds),
        ],
        services=[
            dict(servicename=f"Scheduler {n}", status_desc=s)
            for n, s in enumerate("bBb")
        ],
    )
    dashboard = operations_dashboard(spark, extracts, mart.location)
    assert (rows_of(dashboard.status), rows_of(dashboard.jobs)) == (
        [(None, "B,b,b")],
        [],
    )

    mart.job_dim.replace(worked.job_dim)
    mart.job_runs.replace(worked.job_runs)
    mart.excluded_jobs.replace(spark.sql("SELECT 'C' job_id"))
    refresh_active(mart, extracts, AS_OF_TIME)
    original_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    jobs = rows_of(
        operations_dashboard(spark, extracts, mart.location, clock=AS_OF_TIME).jobs
    )
    status = (at(12, 0), "B,b,b")
    next_due = AS_OF_TIME.replace(second=40)
    assert jobs == [
        (
            "A",
            "Job A",
            True,
            200,
            None,
            datetime(2020, 9, 28, 10, 9, 3),
            next_due,
            *status,
        ),
        ("B", "Job B", True, 80, None, datetime(2020, 9, 29, 0, 35, 1), None, *status),
        ("D", "D", True, 3620, None, None, None, *status),
        ("E", "Job E", False, None, None, None, None, *status),
    ]
    filtered_dashboard = operations_dashboard(
        spark, extracts, mart.location, "b", AS_OF_TIME
    )
    assert rows_of(filtered_dashboard.jobs) == [jobs[1]]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    }
