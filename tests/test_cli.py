"""End-to-end CLI tests, from raw extracts to the dashboard."""

from datetime import datetime

import pytest

from jobmart.cli import main
from jobmart.sources.tables import Table
from jobmart.streaming.activity import HOURLY_WORKLOAD
from tests.builders import write_extracts
from tests.comparing import rows_of
from tests.worked_case import AS_OF_TIME, TABLES, make_activity_row, at


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def source(tmp_path):
    polls = [
        make_activity_row("C", at(13, 0), polled_at=at(13, 5), current_session_id=2)
    ]
    services = [dict(servicename="Scheduler", status_desc="Running")]
    return write_extracts(tmp_path / "source", **TABLES, polls=polls, services=services)


def test_mart_lifecycle_end_to_end(run, source, tmp_path):
    raw_args = ("--source", source)
    mart_args = ("--mart", tmp_path / "mart")
    landed_args = ("--source", tmp_path / "landed", "--format", "landed")

    assert "job_history" in run("ingest", *raw_args, "--target", tmp_path / "landed")
    assert run("install", *mart_args).startswith("jobmart_")
    run("rebuild", *landed_args, *mart_args)
    run("reload", "job_dim", *raw_args, *mart_args)
    run("exclude", *landed_args, *mart_args, "job b")
    assert run("refresh", *landed_args, *mart_args, "--clock", AS_OF_TIME) == "1\n"
    dashboard = run("dashboard", *mart_args)
    assert (
        "Job A" in dashboard
        and "2020-09-29 12:06:00" in dashboard
        and "Job B" not in dashboard
    )

    operations = run(
        "operations", *landed_args, *mart_args, "--clock", AS_OF_TIME, "--job-id", "a"
    )
    assert (
        "Running" in operations
        and "2020-09-28 10:09:03" in operations
        and "Job C" not in operations
    )
    estimates = run(
        "report", "active_job_etas", *landed_args, *mart_args, "--clock", AS_OF_TIME
    )
    assert "2020-09-29 12:06:00" in estimates and "|B " not in estimates
    empty_source_args = ("--source", write_extracts(tmp_path / "empty"))
    assert "2020-09-28 08:08:00" in run(
        "report", "job_runs", *empty_source_args, *mart_args
    )
    assert "job_runs" not in run("reconcile", mart_args[1], mart_args[1])

    stale_polls = [
        make_activity_row("A", at(1, 0), polled_at=at(2, 0), current_session_id=2)
    ]
    with pytest.raises(ValueError, match="older than the mart's newest snapshot"):
        run(
            "backfill",
            "--source",
            write_extracts(tmp_path / "old", polls=stale_polls),
            *mart_args
        )
    assert run("dashboard", *mart_args) == dashboard

    assert "1400" in run("report", "bottleneck_steps", *landed_args, *mart_args)
    run("export", *landed_args, *mart_args, "--target", tmp_path / "export")
    assert (tmp_path / "export/history_report/run_day=2020-09-28").is_dir()

    run("stream", "snapshots", *raw_args, *mart_args)
    dashboard = run("dashboard", *mart_args)
    assert (
        "Job C" in dashboard
        and "2020-09-29 13:05:00" in dashboard
        and "Job A" not in dashboard
    )

    run("purge", *mart_args, "--today", "2020-09-30")
    assert "Job C" not in run("dashboard", *mart_args)


def test_incremental_merge_backfill_and_archive(run, source, tmp_path):
    raw_args = ("--source", source)
    mart_args = ("--mart", tmp_path / "mart")

    assert run("merge", *raw_args, *mart_args, "--delivery", 1) == "merged\n"
    assert run("merge", *raw_args, *mart_args, "--delivery", 1) == "merged before\n"
    run("backfill", *raw_args, *mart_args)
    assert "Job C" in run("dashboard", *mart_args)

    run("archive", *mart_args, "--before", "2020-09-29")
    report = run("report", "bottleneck_steps", *raw_args, *mart_args)
    assert "|B " in report and "|A " not in report


def test_daily_batch_and_stream_share_mart_location(spark, run, source, tmp_path):
    location = str(tmp_path / "mart")
    assert "2020-09-29 13:05:00" in run("daily", "--source", source, "--mart", location)
    run("stream", "hourly_workload", "--source", source, "--mart", location)
    workload = Table(spark, location, HOURLY_WORKLOAD).read()
    assert rows_of(workload) == [(at(13, 0), "Loads", 1, 1, at(13, 0))]


def test_query_saves_result_as_parquet(spark, run, source, tmp_path):
    run("query", "running_jobs", "--source", source, "--save-to", tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert rows_of(result_df, "job_id") == [("A",), ("B",), ("C",), ("D",)]


def test_query_defaults_to_current_time_and_accepts_job_id_and_date_range(
    spark, run, source, tmp_path
):
    started_at = datetime.now()
    run("query", "active_job_etas", "--source", source, "--save-to", tmp_path / "now")
    estimates = spark.read.parquet(str(tmp_path / "now")).dropna()
    assert min(rows_of(estimates, "EstimatedCompletion"))[0] > started_at

    detail = run("query", "job_history_detail", "--source", source, "--job-id", "d")
    assert "2020-09-28 07:00:10" in detail and "08:00:00" not in detail
    with pytest.raises(SystemExit, match="needs --last"):
        run("query", "planned_load", "--source", source, "--first", "2030-01-01")
    date_args = ("--first", "2030-01-01", "--last", "2030-01-01")
    assert "2030-01-01 23:00:00" in run(
        "query", "planned_load", "--source", source, *date_args
    )


def test_collect_writes_catalog_tables_as_parquet(run, worked, tmp_path):
    worked.extracts.jobs.createOrReplaceTempView("scheduler_jobs")
    run("collect", "jobs=scheduler_jobs", "--target", tmp_path)
    assert list((tmp_path / "jobs").rglob("*.parquet"))
