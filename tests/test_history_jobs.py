"""Tests for history rebuild, merge, archive and export jobs, including failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from jobmart.plans import export, merge, retention
from jobmart.plans.daily import daily_cycle
from jobmart.plans.history import History, StoredHistory
from jobmart.plans.rebuild import rebuild_history
from jobmart.queries.catalog import named_queries
from jobmart.sources.extracts import read_sources
from jobmart.streaming.feeds import Feed
from jobmart.streaming.history import stream_step_baselines
from tests.builders import (
    make_successful_run,
    make_job_definitions,
    with_ids,
    write_extracts,
)
from tests.comparing import assert_df_equal, expected_rows, rows_of
from tests.messy import generate_messy_extracts
from tests.stops import stop_at
from tests.worked_case import JOB_HISTORY, TABLES, make_activity_row, at


def assert_history_matches_source(source, mart):
    for table in mart.history_tables:
        expected = expected_rows(source, table.layout.name)
        assert_df_equal(table.read(), expected)
        assert_df_equal(mart.spark.table(table.sql_name), expected)


def test_interrupted_rebuild_preserves_old_rows_and_resumes_at_failed_stage(
    spark, mart, worked, messy_source
):
    rebuild_history(mart, worked.extracts)
    readers = (*(table.read for table in mart.history_tables[2:]), mart.profiles)
    old_rows = [rows_of(read()) for read in readers]

    messy_extracts = read_sources(spark, messy_source)
    with stop_at("step_runs", "replace"):
        rebuild_history(mart, messy_extracts)
    assert [rows_of(read()) for read in readers] == old_rows

    run_files = mart.job_runs.read().inputFiles()
    rebuild_history(mart, messy_extracts, resume=True)
    assert mart.job_runs.read().inputFiles() == run_files
    assert_history_matches_source(messy_source, mart)
    assert (
        mart.quarantine.read().count()
        == expected_rows(messy_source, "history_quarantine").num_rows
    )

    empty_log_extracts = messy_extracts.replacing(
        job_history=messy_extracts.job_history.limit(0)
    )
    for name in ("active_job_etas", "walk_forward_error", "completeness_rule_diff"):
        actual_df = named_queries()[name](
            spark, StoredHistory(empty_log_extracts, mart)
        )
        assert_df_equal(actual_df, expected_rows(messy_source, name))

    with pytest.raises(ValueError, match="filled by rebuilds"):
        merge.merge_delivery(mart, messy_extracts, 1)


def test_incremental_merges_match_rebuild_with_late_rows_changed_definitions_and_retry(
    mart, extracts_of, tmp_path
):
    tables = generate_messy_extracts(seed=2)
    log_rows = tables["job_history"]
    early_rows = [row for row in log_rows if row["loaded_at"] < datetime(2024, 4, 2)]
    late_rows = [row for row in log_rows if row["loaded_at"] >= datetime(2024, 4, 1)]
    partial_steps = tables["job_steps"][3:]

    initial_tables = tables | dict(job_history=early_rows, job_steps=partial_steps)
    assert merge.merge_delivery(mart, extracts_of(**initial_tables), 1)
    assert_history_matches_source(
        write_extracts(tmp_path / "first", **initial_tables), mart
    )

    final_tables = tables | dict(jobs=tables["jobs"][:-1])
    second_batch = extracts_of(**final_tables | {"job_history": late_rows})
    with stop_at("complete_runs", "replace_weeks"):
        merge.merge_delivery(mart, second_batch, 2)
    assert merge.merge_delivery(mart, second_batch, 2)
    assert not merge.merge_delivery(mart, second_batch, 2)
    assert_history_matches_source(
        write_extracts(tmp_path / "final", **final_tables), mart
    )


def test_merge_writes_only_recent_partitions_and_archiving_keeps_tables_consistent(
    mart, extracts_of, tmp_path
):
    jobs = make_job_definitions(A=2, B=1)
    january_rows = make_successful_run(
        "A", datetime(2024, 1, 2), 10, 20
    ) + make_successful_run("B", datetime(2024, 1, 2), 7)
    march_rows = with_ids(
        make_successful_run("A", datetime(2024, 3, 5), 30, 40), first=100
    )

    merge.merge_delivery(
        mart, extracts_of(**jobs, job_history=with_ids(january_rows)), 1
    )
    january_files = set(mart.step_runs.read().inputFiles())
    merge.merge_delivery(mart, extracts_of(**jobs, job_history=march_rows), 2)
    assert january_files < set(mart.step_runs.read().inputFiles())
    assert rows_of(merge.baseline_changes(mart)) == [
        ("A", 2, 50, 0, 2),
        ("B", 1, 7, 0, 1),
    ]

    retention.archive_history(mart, date(2024, 2, 1))
    assert_history_matches_source(
        write_extracts(tmp_path / "kept", **jobs, job_history=march_rows), mart
    )


def test_archive_retry_does_not_lose_or_duplicate_rows(mart, worked):
    mart.job_dim.replace(worked.job_dim)
    retention.store_log(mart, worked.extracts.job_history)
    cutoff = datetime(2020, 9, 28, 9, 36)
    with stop_at("history_log", "replace_weeks"):
        retention.archive_history(mart, cutoff)
    retention.archive_history(mart, cutoff)
    retention.store_log(mart, worked.extracts.job_history)

    archive = mart.history_archive
    assert rows_of(archive.read(), "instance_id") == [(n,) for n in (*range(1, 9), 20)]
    assert rows_of(mart.history_log.read(), "instance_id") == [
        (n,) for n in range(9, 20)
    ]
    run_mapping_df = retention.run_number_map(mart).where("job_id = 'A'")
    assert rows_of(run_mapping_df, "old_job_instance", "new_job_instance") == [
        (1, None),
        (2, 1),
        (3, 2),
    ]
    assert mart.job_runs.read().count() == 4


def test_export_overwrites_previous_export(spark, worked, extracts_of, tmp_path):
    def list_partitions():
        files = export.read_export(spark, str(tmp_path)).inputFiles()
        return sorted({Path(file).parent.name for file in files})

    export.export_history(worked, str(tmp_path))
    assert list_partitions() == ["run_day=2020-09-28", "run_day=2020-09-29"]
    export.export_history(
        History(extracts_of(**TABLES | {"job_history": JOB_HISTORY[:4]})), str(tmp_path)
    )
    assert list_partitions() == ["run_day=2020-09-28"]


def test_failed_export_preserves_previous_export(spark, worked, tmp_path):
    export.export_history(worked, str(tmp_path))
    original_rows = rows_of(export.read_export(spark, str(tmp_path)))
    failing_expr = expr("if(step_id > 0, raise_error('stopped on purpose'), step_name)")
    steps_df = worked.extracts.job_steps.withColumn("step_name", failing_expr)
    with pytest.raises(Exception, match="stopped on purpose"):
        export.export_history(
            History(worked.extracts.replacing(job_steps=steps_df)), str(tmp_path)
        )
    assert (
        original_rows
        and rows_of(export.read_export(spark, str(tmp_path))) == original_rows
    )


def test_missing_log_column_fails_every_job_before_writing(
    spark, mart, worked, tmp_path
):
    source = write_extracts(tmp_path / "source", **TABLES)
    invalid_df = worked.extracts.job_history.drop("run_status")
    invalid_df.write.parquet(f"{source}/job_history.parquet", mode="overwrite")
    for job in (
        lambda: rebuild_history(mart, read_sources(spark, source)),
        lambda: merge.merge_delivery(mart, read_sources(spark, source), 1),
        lambda: stream_step_baselines(Feed(spark, source), mart).awaitTermination(),
    ):
        with pytest.raises(Exception, match="run_status should be int but is missing"):
            job()
    assert not any(table.exists() for table in mart.history_tables)


def test_daily_cycle_processes_new_polls_on_same_day_rerun(
    spark, extracts_of, tmp_path
):
    polls = [
        make_activity_row("A", at(7, 0), polled_at=at(hour, 0), current_session_id=2)
        for hour in (8, 9)
    ]
    daily_cycle(spark, extracts_of(**TABLES, polls=polls[:1]), str(tmp_path))
    report_df = daily_cycle(spark, extracts_of(**TABLES, polls=polls), str(tmp_path))
    assert rows_of(report_df) == [(date(2020, 9, 29), 3, 0, 2, 1, 400, at(9, 0))]
