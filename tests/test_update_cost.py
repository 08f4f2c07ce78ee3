"""Check that merges and log streams read only the weekly partitions that new rows can affect."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from jobmart.plans import merge, retention
from jobmart.streaming import failures, history
from jobmart.streaming.feeds import Feed
from tests.builders import (
    add_file,
    make_successful_run,
    make_job_definitions,
    make_log_row,
    with_ids,
    write_extracts,
)
from tests.comparing import assert_df_equal, expected_rows, rows_of
from tests.stops import stop_at
from tests.test_history_jobs import assert_history_matches_source


def wednesday_at(week: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 3) + timedelta(weeks=week, minutes=minute)


def make_weekly_history(week: int) -> list[dict]:
    failure_burst = [
        make_log_row("A", 1, wednesday_at(week, minute), 0, status=0)
        for minute in (60, 70, 80)
    ]
    return make_successful_run("A", wednesday_at(week), 10, 20 + week) + failure_burst


EXISTING_ROWS = with_ids(
    [row for week in range(8) for row in make_weekly_history(week)]
)
LATE_RUN = make_successful_run("A", wednesday_at(2, -30), 500, 600)
LATE_FAILURE = make_log_row("A", 2, wednesday_at(2, 90), 0, status=0)
INCREMENTAL_BATCH = with_ids(
    [*LATE_RUN, LATE_FAILURE, *make_successful_run("NEW", wednesday_at(7), 5)],
    first=100,
)


def corrupt_unaffected_partitions(table_dir: Path) -> None:
    """Corrupt the Parquet files in unaffected partitions so that any read of them fails."""
    week_starts = (
        wednesday_at(week).date() - timedelta(2) for week in (0, 1, 3, 4, 5, 6)
    )
    files = [
        file
        for week_start in week_starts
        for file in table_dir.glob(f"*/week={week_start}/*.parquet")
    ]
    assert len(files) >= 6
    for file in files:
        file.write_bytes(b"spoiled")


def test_merge_of_late_run_and_new_job_skips_unaffected_partitions(
    mart, extracts_of, tmp_path
):
    merge.merge_delivery(
        mart, extracts_of(**make_job_definitions(A=2), job_history=EXISTING_ROWS), 1
    )
    corrupt_unaffected_partitions(tmp_path / "mart/history_log")
    jobs = make_job_definitions(A=2, NEW=1)
    merge.merge_delivery(mart, extracts_of(**jobs, job_history=INCREMENTAL_BATCH), 2)
    assert_history_matches_source(
        write_extracts(
            tmp_path / "all", **jobs, job_history=EXISTING_ROWS + INCREMENTAL_BATCH
        ),
        mart,
    )


def test_run_renumbering_is_idempotent_after_interrupted_merge(
    mart, extracts_of, tmp_path
):
    jobs = make_job_definitions(A=2)
    merge.merge_delivery(mart, extracts_of(**jobs, job_history=EXISTING_ROWS), 1)
    with stop_at("weekly_totals", "replace_weeks"):
        merge.merge_delivery(
            mart, extracts_of(**jobs, job_history=INCREMENTAL_BATCH), 2
        )
    merge.merge_delivery(mart, extracts_of(**jobs, job_history=INCREMENTAL_BATCH), 2)
    assert_history_matches_source(
        write_extracts(
            tmp_path / "all", **jobs, job_history=EXISTING_ROWS + INCREMENTAL_BATCH
        ),
        mart,
    )


def test_redelivered_archived_rows_are_not_reinserted(mart, extracts_of):
    delivery = extracts_of(**make_job_definitions(A=2), job_history=EXISTING_ROWS)
    merge.merge_delivery(mart, delivery, 1)
    retention.archive_history(mart, date(2024, 2, 1))
    runs_before = rows_of(mart.job_runs.read())
    merge.merge_delivery(mart, delivery, 2)
    full_history_df = mart.history_log.read().union(mart.history_archive.read())
    assert rows_of(full_history_df, "instance_id") == [
        (row["instance_id"],) for row in EXISTING_ROWS
    ]
    assert rows_of(mart.job_runs.read()) == runs_before and len(runs_before) == 3


@pytest.mark.parametrize(
    ("job", "log", "result"),
    [
        (history.stream_run_assembly, history.ASSEMBLY_LOG, history.ASSEMBLED_RUNS),
        (
            failures.stream_failure_bursts,
            failures.FAILED_STEPS,
            failures.FAILURE_BURSTS,
        ),
        (history.stream_step_baselines, history.BASELINE_LOG, None),
    ],
    ids=["run_assembly", "failure_bursts", "step_baselines"],
)
def test_streams_skip_unaffected_partitions_for_late_rows(
    spark, mart, tmp_path, job, log, result
):
    source = write_extracts(
        tmp_path / "source",
        **make_job_definitions(A=2, NEW=1),
        job_history=EXISTING_ROWS,
    )
    target, table = (
        (mart.location, mart.table(result)) if result else (mart, mart.step_baselines)
    )
    job(Feed(spark, source), target).awaitTermination()
    corrupt_unaffected_partitions(tmp_path / "mart" / log.name)
    add_file(source, "job_history", INCREMENTAL_BATCH)
    job(Feed(spark, source), target).awaitTermination()
    assert_df_equal(table.read(), expected_rows(source, job.__name__))
