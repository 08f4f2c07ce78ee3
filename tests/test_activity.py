"""Test running jobs and their ETAs against a hand-calculated example."""

import pytest

from jobmart.functions.times import timestamp_lit
from jobmart.operators import activity, dashboard
from jobmart.plans.history import History
from tests import worked_case
from tests.builders import make_df
from tests.comparing import rows_of
from tests.worked_case import AS_OF_TIME, EXPECTED_ESTIMATES, TABLES, at


@pytest.fixture
def running(extracts_of):
    return lambda *rows: History(
        extracts_of(**TABLES | {"job_activity": list(rows)})
    ).running_jobs


def test_etas_omit_idle_finished_excluded_and_interrupted_jobs(worked, worked_profiles):
    etas = activity.active_job_etas(
        worked.running_jobs, worked_profiles, timestamp_lit(AS_OF_TIME)
    )
    assert rows_of(etas) == EXPECTED_ESTIMATES


def test_running_jobs_is_empty_without_sessions(extracts_of):
    assert History(extracts_of(**TABLES | {"sessions": []})).running_jobs.isEmpty()


def test_eta_is_null_when_no_steps_remain(running, worked_profiles):
    jobs = running(worked_case.make_activity_row("A", at(11, 57), step=3))
    etas = activity.active_job_etas(jobs, worked_profiles, timestamp_lit(AS_OF_TIME))
    assert rows_of(etas) == [("A", 200, 2, None, None)]


def test_earlier_start_time_does_not_change_eta(running, worked_profiles):
    jobs = running(worked_case.make_activity_row("A", at(10, 57), step=1))
    etas = activity.active_job_etas(jobs, worked_profiles, timestamp_lit(AS_OF_TIME))
    assert rows_of(etas) == [("A", 3800, 2, 310, at(12, 6))]


def test_job_average_eta_is_relative_to_start_time(worked, worked_profiles):
    etas = activity.eta_from_job_average(worked.running_jobs, worked_profiles)
    expected = [("A", at(12, 6)), ("B", at(12, 32)), ("C", None), ("D", None)]
    assert rows_of(etas, "job_id", "EstimatedCompletion") == expected


def test_progress_adjusted_eta_uses_last_step_start_time(running, worked_profiles):
    jobs = running(
        worked_case.make_activity_row(
            "A", at(11, 0), step=2, last_executed_step_date=at(11, 50)
        ),
        worked_case.make_activity_row("B", at(11, 59)),
    )
    etas = activity.eta_progress_adjusted(
        jobs, worked_profiles, timestamp_lit(AS_OF_TIME)
    )
    assert rows_of(etas, "job_id", "remaining_seconds", "behind_seconds") == [
        ("A", 0, 310),
        ("B", 1320, 0),
    ]


def test_service_prefix_treats_wildcards_as_literals(spark):
    rows = [("a_% one", "Running"), ("A_% two", "Running"), ("abc", "Stopped")]
    services = make_df(spark, rows, "servicename string, status_desc string")
    assert rows_of(dashboard.service_status(services, "a_%")) == [
        ("Running",),
        ("Running",),
    ]
