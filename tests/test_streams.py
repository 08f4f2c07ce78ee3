"""Check that streaming output matches batch SQL regardless of micro-batch boundaries.

Each stream processes its first batch, is interrupted during the second, and is then restarted
to process that batch and the rest. The last batch contains duplicates of earlier rows.
"""

from datetime import datetime, timedelta

import pytest

from jobmart.plans.history import History
from jobmart.queries.common import create_mart_with_baselines
from jobmart.sources.extracts import read_sources
from jobmart.sources.layouts import HISTORY_LOG, QUARANTINE
from jobmart.sources.tables import Table
from jobmart.streaming import activity, failures, history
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
from tests.messy import generate_messy_extracts
from tests.stops import stop_at

TABLES = generate_messy_extracts(seed=1)


def batch_by_delivery():
    """Batch history rows by load time, with late-arriving rows and runs that span batches."""
    rows = sorted(TABLES["job_history"], key=lambda row: row["loaded_at"])
    first_split = len(rows) // 2
    second_split = len(rows) * 4 // 5
    return "job_history", [
        rows[:first_split],
        rows[first_split:second_split],
        rows[second_split:] + rows[first_split - 9 : first_split],
    ]


def batch_by_poll_time():
    poll_times = sorted({row["polled_at"] for row in TABLES["polls"]})
    groups = (poll_times[:1], poll_times[1:4], poll_times[3:])
    return "polls", [
        [row for row in TABLES["polls"] if row["polled_at"] in g] for g in groups
    ]


def make_shuffled_batches(extract_name):
    rows = TABLES[extract_name]
    return extract_name, [rows[0::3], rows[1::3], rows[2::3] + rows[:20]]


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def stored(spark, location):
    return lambda layout: Table(spark, location, layout).read()


@pytest.fixture
def feed_with_a_stop(spark, tmp_path):
    def run_with_restart(job, target, batches, failure_point):
        extract_name, (first_batch, *remaining_batches) = batches
        source = write_extracts(
            tmp_path / "source", **TABLES | {extract_name: first_batch}
        )
        feed = Feed(spark, source, files_per_portion=1)
        job(feed, target).awaitTermination()
        add_file(source, extract_name, remaining_batches[0])
        with stop_at(*failure_point):
            job(feed, target).awaitTermination()
        add_file(source, extract_name, remaining_batches[1])
        job(feed, target).awaitTermination()

    return run_with_restart


@pytest.fixture
def with_baselines(spark, messy_source):
    return create_mart_with_baselines(spark, History(read_sources(spark, messy_source)))


def test_history_ingest(feed_with_a_stop, location, stored, messy_source):
    failure_point = ("history_quarantine", "add_new")
    feed_with_a_stop(
        history.stream_history_ingest,
        location,
        make_shuffled_batches("job_history"),
        failure_point,
    )
    assert_df_equal(stored(HISTORY_LOG), expected_rows(messy_source, "decode_history"))
    report_df = history.delivery_report(stored(HISTORY_LOG), stored(QUARANTINE))
    assert_df_equal(report_df, expected_rows(messy_source, "stream_history_ingest"))


@pytest.mark.parametrize(
    ("job", "layout", "portions"),
    [
        (history.stream_run_assembly, history.ASSEMBLED_RUNS, batch_by_delivery()),
        (failures.stream_failure_rates, failures.FAILURE_RATES, batch_by_delivery()),
        (failures.stream_failure_bursts, failures.FAILURE_BURSTS, batch_by_delivery()),
        (
            activity.stream_activity_upsert,
            activity.ACTIVITY_COPY,
            make_shuffled_batches("polls"),
        ),
        (
            activity.stream_hourly_workload,
            activity.HOURLY_WORKLOAD,
            make_shuffled_batches("polls"),
        ),
    ],
    ids=[
        "run_assembly",
        "failure_rates",
        "failure_bursts",
        "activity_upsert",
        "hourly_workload",
    ],
)
def test_streaming_merges_match_batch_results(
    feed_with_a_stop, location, stored, messy_source, job, layout, portions
):
    feed_with_a_stop(job, location, portions, (layout.name, "merge"))
    assert_df_equal(stored(layout), expected_rows(messy_source, job.__name__))


def test_hourly_workload_includes_late_arriving_polls_and_unknown_jobs(
    spark, tmp_path, location, stored
):
    source = write_extracts(tmp_path / "source", **make_job_definitions(A=1))
    newer_time = datetime(2024, 4, 30, 5)
    older_time = datetime(2024, 4, 2, 5)
    for job, time in ("A", newer_time), ("GONE", older_time):
        run = dict(
            job_id=job, session_id=1, current_session_id=1, start_execution_date=time
        )
        add_file(source, "polls", [run | dict(polled_at=time)])
        activity.stream_hourly_workload(
            Feed(spark, source), location
        ).awaitTermination()
    assert rows_of(stored(activity.HOURLY_WORKLOAD)) == [
        (older_time, activity.UNKNOWN_CATEGORY, 1, 1, older_time),
        (newer_time, "Loads", 1, 1, newer_time),
    ]


def test_activity_changes(feed_with_a_stop, location, stored, messy_source):
    feed_with_a_stop(
        activity.stream_activity_changes,
        location,
        batch_by_poll_time(),
        ("open_runs", "replace"),
    )
    expected = expected_rows(messy_source, "stream_activity_changes")
    assert_df_equal(stored(activity.ACTIVITY_CHANGES), expected)


def test_step_baselines(feed_with_a_stop, mart, messy_source):
    failure_point = ("step_baselines", "replace")
    feed_with_a_stop(
        history.stream_step_baselines, mart, batch_by_delivery(), failure_point
    )
    assert_df_equal(
        mart.step_baselines.read(), expected_rows(messy_source, "step_baselines")
    )
    assert_df_equal(
        mart.job_baselines.read(), expected_rows(messy_source, "job_baselines")
    )


def test_late_arriving_steps_complete_then_invalidate_a_run(spark, mart, tmp_path):
    sunday_night = datetime(2024, 1, 7, 23, 59)
    first_step, second_step, outcome = with_ids(
        make_successful_run("A", sunday_night, 120, 30)
    )
    undefined_step = second_step | dict(instance_id=9, step_id=3)
    source = write_extracts(
        tmp_path / "source", **make_job_definitions(A=2), job_history=[outcome]
    )

    for row, expected in (
        (first_step, []),
        (second_step, [("A", 1, 1, 120), ("A", 2, 1, 30)]),
        (undefined_step, []),
    ):
        add_file(source, "job_history", [row])
        history.stream_step_baselines(Feed(spark, source), mart).awaitTermination()
        assert rows_of(spark.table(mart.step_baselines.sql_name)) == expected


def test_snapshots(feed_with_a_stop, with_baselines, messy_source):
    feed_with_a_stop(
        activity.stream_snapshots,
        with_baselines,
        batch_by_poll_time(),
        ("refresh_log", "add_new"),
    )
    assert_df_equal(
        with_baselines.snapshots.read(), expected_rows(messy_source, "stream_snapshots")
    )
    expected_refreshes = expected_rows(messy_source, "captures").select(
        ["RefreshKey", "RefreshDate"]
    )
    assert_df_equal(with_baselines.refresh_log.read(), expected_refreshes)


def test_overrun_alerts(feed_with_a_stop, with_baselines, messy_source):
    failure_point = ("overrun_alerts", "add_new")
    feed_with_a_stop(
        activity.stream_overrun_alerts,
        with_baselines,
        batch_by_poll_time(),
        failure_point,
    )
    alerts_df = with_baselines.table(activity.OVERRUN_ALERTS).read()
    assert_df_equal(alerts_df, expected_rows(messy_source, "stream_overrun_alerts"))


def test_late_arriving_failure_merges_unreported_failures_into_a_later_burst(
    spark, tmp_path, location, stored
):
    times = [datetime(2024, 1, 7, 22, 45) + timedelta(minutes=30 * n) for n in range(6)]
    rows = with_ids([make_log_row("A", 1, time, 0, status=0) for time in times])
    source = write_extracts(tmp_path / "source", job_history=rows[:2] + rows[3:])

    failures.stream_failure_bursts(Feed(spark, source), location).awaitTermination()
    assert rows_of(stored(failures.FAILURE_BURSTS)) == [("A", times[3], times[5], 3, 1)]
    add_file(source, "job_history", [rows[2]])
    failures.stream_failure_bursts(Feed(spark, source), location).awaitTermination()
    assert rows_of(stored(failures.FAILURE_BURSTS)) == [("A", times[0], times[5], 6, 1)]


def test_polling_feed_processes_new_files_with_adaptive_execution_enabled(
    spark, tmp_path, location
):
    source = write_extracts(tmp_path / "odd [name]", polls=TABLES["polls"][:2])
    recorded_batches = []

    def record_batch(batch):
        aqe_enabled = batch.polls.sparkSession.conf.get("spark.sql.adaptive.enabled")
        recorded_batches.append((batch.polls.count(), aqe_enabled))

    query = Feed(spark, source, every="100 milliseconds").start(
        "polls", record_batch, location, "noting"
    )
    try:
        query.processAllAvailable()
        add_file(source, "polls", TABLES["polls"][:3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert recorded_batches == [(2, "true"), (3, "true")]
