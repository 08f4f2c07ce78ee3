"""Tests for mart initialization, snapshot publishing, views and snapshot purging."""

from datetime import date, datetime

import pytest

from jobmart.operators import dashboard
from jobmart.plans import rebuild, refresh
from jobmart.sources.mart import ensure_mart
from tests.builders import make_df
from tests.comparing import assert_df_equal, rows_of
from tests.stops import stop_at
from tests.worked_case import (
    AS_OF_TIME,
    EXPECTED_ESTIMATES,
    TABLES,
    make_activity_row,
    at,
)


@pytest.fixture
def ready(mart, worked, worked_baselines):
    mart.job_dim.replace(worked.job_dim)
    mart.step_baselines.replace(worked_baselines[0])
    mart.job_baselines.replace(worked_baselines[1])
    return mart


@pytest.fixture
def captures(extracts_of):
    def make_poll_extracts(*poll_times):
        polls = [
            make_activity_row("A", at(0, 0), polled_at=time, current_session_id=2)
            for time in poll_times
        ]
        return extracts_of(polls=polls)

    return make_poll_extracts


def get_refresh_keys(table):
    return [key for (key,) in rows_of(table.read().select("RefreshKey").distinct())]


def test_new_mart_has_expected_table_schemas_and_empty_views(spark, mart):
    assert len(mart.public_tables) == 9
    for table in mart.public_tables:
        assert dict(spark.table(table.sql_name).dtypes) == table.layout.types
    assert rows_of(mart.view("current_active_jobs")) == []
    assert rows_of(mart.view("last_refresh")) == [(None,)]


def test_existing_mart_is_readable_when_registered_in_new_database(
    spark, worked, tmp_path
):
    location = str(tmp_path / "Bob's mart 100%")
    refresh.refresh_active(ensure_mart(spark, location), worked.extracts, AS_OF_TIME)
    assert (
        ensure_mart(spark, location, "reopened").view("current_active_jobs").count()
        == 4
    )


def test_ensure_mart_rejects_existing_database_at_different_location(
    spark, mart, tmp_path
):
    with pytest.raises(ValueError, match="exists and is not the mart"):
        ensure_mart(spark, str(tmp_path / "elsewhere"), mart.database)


def test_view_shows_latest_logged_snapshot_even_when_empty(ready, worked, extracts_of):
    assert refresh.refresh_active(ready, worked.extracts, AS_OF_TIME) == 1
    names = ["Job A", "Job B", "Job C", "D"]
    expected = sorted(
        (1, name, *estimate[1:]) for name, estimate in zip(names, EXPECTED_ESTIMATES)
    )
    assert rows_of(ready.view("current_active_jobs")) == expected
    tables = (ready.snapshots.read(), ready.refresh_log.read(), ready.job_dim.read())
    assert rows_of(dashboard.current_active_jobs(*tables)) == expected

    idle_extracts = extracts_of(**TABLES | {"job_activity": []})
    assert (
        refresh.refresh_active(ready, idle_extracts, datetime(2020, 9, 29, 12, 1, 30))
        == 2
    )
    assert rows_of(ready.view("current_active_jobs")) == []
    assert rows_of(ready.view("last_refresh")) == [(at(12, 2),)]
    assert_df_equal(
        dashboard.last_refresh(ready.refresh_log.read()), ready.view("last_refresh")
    )
    assert get_refresh_keys(ready.snapshots) == [1]


def test_refresh_produces_estimates_after_reloading_each_stage(mart, worked):
    for stage in rebuild.STAGES:
        rebuild.reload_table(mart, worked.extracts, stage)
    refresh.refresh_active(mart, worked.extracts, AS_OF_TIME)
    assert rows_of(mart.snapshots.read().drop("RefreshKey")) == EXPECTED_ESTIMATES


def test_updated_baseline_applies_to_next_snapshot(ready, captures):
    refresh.publish_captures(ready, captures(at(1, 0)))
    ready.step_baselines.replace(ready.step_baselines.read().where("step_id = 3"))
    refresh.publish_captures(ready, captures(at(2, 0)))
    assert rows_of(ready.snapshots.read(), "RefreshKey", "AverageDuration") == [
        (1, 400),
        (2, 90),
    ]


def test_refresh_uses_previous_baselines_when_rebuild_fails_between_baseline_writes(
    ready, worked
):
    empty_log_extracts = worked.extracts.replacing(
        job_history=worked.extracts.job_history.limit(0)
    )
    with stop_at("job_baselines", "replace"):
        rebuild.rebuild_history(ready, empty_log_extracts)
    assert ready.step_baselines.read().isEmpty()
    refresh.refresh_active(ready, worked.extracts, AS_OF_TIME)
    assert rows_of(ready.snapshots.read().drop("RefreshKey")) == EXPECTED_ESTIMATES

    rebuild.rebuild_history(ready, empty_log_extracts, resume=True)
    assert ready.profiles().isEmpty()


def test_refresh_applies_mart_job_exclusions(spark, ready, worked):
    ready.excluded_jobs.replace(make_df(spark, [("A",), ("D",)], "job_id string"))
    refresh.refresh_active(ready, worked.extracts, AS_OF_TIME)
    assert rows_of(ready.snapshots.read(), "job_id") == [("B",), ("C",)]


def test_failed_refresh_is_not_published_and_its_key_is_not_reused(ready, worked):
    with stop_at("refresh_log", "add_new"):
        refresh.refresh_active(ready, worked.extracts, AS_OF_TIME)
    assert rows_of(ready.view("current_active_jobs")) == []
    assert refresh.refresh_active(ready, worked.extracts, AS_OF_TIME) == 2
    assert (get_refresh_keys(ready.snapshots), get_refresh_keys(ready.refresh_log)) == (
        [1, 2],
        [2],
    )


def test_publish_captures_preserves_refresh_keys_on_retry(ready, captures):
    with stop_at("refresh_log", "add_new"):
        refresh.publish_captures(ready, captures(at(1, 0), at(2, 0)))
    refresh.publish_captures(ready, captures(at(3, 0), at(2, 0), at(1, 0)))
    assert rows_of(ready.refresh_log.read()) == [(n, at(n, 0)) for n in (1, 2, 3)]
    elapsed = rows_of(ready.snapshots.read(), "RefreshKey", "CurrentDuration")
    assert elapsed == [(n, n * 3600) for n in (1, 2, 3)]


def test_purge_uses_rounded_timestamps_and_retains_unpublished_rows(
    spark, ready, worked, captures
):
    boundary_captures = captures(
        datetime(2020, 9, 29, 23, 59, 29), datetime(2020, 9, 29, 23, 59, 30)
    )
    refresh.publish_captures(ready, boundary_captures)
    refresh.append_snapshot(ready, worked.extracts, AS_OF_TIME)

    for _ in range(2):
        refresh.purge_snapshots(ready, date(2020, 9, 30))
        assert (
            get_refresh_keys(ready.snapshots),
            get_refresh_keys(ready.refresh_log),
        ) == ([2, 3], [1, 2])

    refresh.publish_captures(ready, boundary_captures)
    assert get_refresh_keys(
        ensure_mart(spark, ready.location, "after_purge").snapshots
    ) == [2, 3]
