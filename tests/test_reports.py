"""Report tests with hand-calculated results: inclusive bounds, ties, nulls and empty input."""

from datetime import date, datetime, timedelta

import pytest

from jobmart.plans.history import History
from jobmart.queries.catalog import named_queries
from tests.builders import (
    make_successful_run,
    make_job_definitions,
    make_log_row,
    with_ids,
)
from tests.comparing import rows_of
from tests.worked_case import AS_OF_TIME, TABLES, make_activity_row, at

MONDAY = datetime(2024, 1, 1)


def monday_at(hour: float) -> datetime:
    return MONDAY + timedelta(hours=hour)


@pytest.fixture
def report(spark, extracts_of):
    def run_report(name: str, tables: dict, *columns: str, **options) -> list[tuple]:
        result_df = named_queries()[name](
            spark, History(extracts_of(**tables)), **options
        )
        return rows_of(result_df, *columns)

    return run_report


def test_schedule_date_and_time_bounds_are_inclusive(report):
    mondays = dict(job_id="a", freq_type=8, freq_interval=2, active_start_date=20240101)
    mondays |= dict(
        active_end_date=20240108, active_start_time=40000, active_end_time=170000
    )
    inside = ["2024-01-01 04:00:00", "2024-01-08 17:00:00"]
    outside = [
        "2024-01-01 03:59:59",
        "2024-01-08 17:00:01",
        "2024-01-02 05:00",
        "2024-01-15 05:00",
    ]
    log = with_ids([make_log_row("A", 1, time, 1) for time in inside + outside])
    schedules = [mondays, mondays, mondays | dict(enabled=0, freq_interval=127)]
    schedules = [
        row | dict(schedule_id=schedule_id) for schedule_id, row in enumerate(schedules)
    ]
    tables = dict(job_history=log * 2, job_schedules=schedules)
    assert report("within_schedule", tables, "instance_id") == [(1,), (2,)]


def test_non_positive_weekday_mask_is_never_due(report):
    schedules = [
        dict(schedule_id=mask, job_id="A", freq_type=8, freq_interval=mask)
        for mask in (-1, 0, 2)
    ]
    date_range = dict(first=date(2024, 1, 1), last=date(2024, 1, 7))
    tables = make_job_definitions(A=1) | dict(job_schedules=schedules)
    assert report("schedule_due_times", tables, **date_range) == [("A", MONDAY, 2)]


def test_job_history_detail_and_drilldown(report):
    columns = ("instance_id", "step_id", "duration_seconds", "run_status")
    assert report("job_history_detail", TABLES, *columns, job_id="d") == [
        (20, 0, 10, 1)
    ]
    assert report("job_history_detail", TABLES, *columns)[4:7] == [
        (5, 1, 60, 1),
        (6, 2, 30, 0),
        (7, 0, 90, 0),
    ]
    columns = ("position", "job_instance", "duration_seconds")
    assert report("job_drilldown", TABLES, *columns, job_id="b") == [
        (1, 2, 301),
        (2, 1, 301),
        (3, 1, 3600),
    ]


def test_deadline_odds_use_only_longer_runs_and_an_inclusive_deadline(report):
    assert report("deadline_odds", TABLES, clock=AS_OF_TIME, deadline=at(12, 5)) == [
        ("A", 2, 0.5, at(12, 5)),
        ("B", 2, 0.5, at(12, 4)),
        ("C", 0, None, None),
        ("D", 0, None, None),
    ]
    odds_at_deadline = report(
        "deadline_odds", TABLES, clock=at(12, 5), deadline=at(12, 5)
    )
    assert odds_at_deadline[0] == ("A", 1, 0.0, at(12, 6))


def test_duration_shift_requires_seven_days_before_and_after(report):
    durations_by_job = {
        "UP": [9] * 7 + [99] * 7,
        "RECENT": [9] * 7 + [99] * 6,
        "FLAT": [9] * 14,
    }
    log = [
        row
        for job, durations in durations_by_job.items()
        for day, duration in enumerate(durations)
        for row in make_successful_run(job, monday_at(24 * day), duration)
    ]
    tables = make_job_definitions(UP=1, RECENT=1, FLAT=1) | dict(
        job_history=with_ids(log)
    )
    expected = ("UP", date(2024, 1, 8), 7, 7, pytest.approx(9), pytest.approx(99))
    assert report("duration_shifts", tables) == [expected]


def test_run_starting_as_another_ends_counts_as_overlap(report):
    intervals = [(0, 3600), (0, 60), (1, 3599), (2, 5)]
    log = with_ids(
        [make_log_row("A", 0, monday_at(hour), seconds) for hour, seconds in intervals]
    )
    columns = ("instance_id", "earlier_instance_id", "overlap_seconds")
    overlaps = report("overlapping_runs", dict(job_history=log * 2), *columns)
    assert overlaps == [(2, 1, 60), (3, 1, 0)]


def test_retry_success_rates_are_grouped_by_retry_number(report):
    attempts = [(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 1, 1), (1, 1, 3), (9, 1, 0)]
    log = [
        make_log_row("A", step, MONDAY, 10, status, retries_attempted=n)
        for step, n, status in attempts
    ]
    assert report(
        "retry_payoff", make_job_definitions(A=1) | dict(job_history=with_ids(log))
    ) == [
        ("A", 1, 1, 2, 1, 20, 0.5, 0),
        ("A", 1, 2, 1, 1, 10, 1.0, 0),
        ("A", 9, 1, 1, 0, 10, 0.0, None),
    ]


def test_maintenance_windows_include_inactive_databases_and_clip_steps_to_since(report):
    tables = dict(
        job_steps=[
            dict(job_id="A", step_id=1, database_name="old"),
            dict(job_id="A", step_id=2),
        ],
        job_history=with_ids(
            [make_log_row("A", step, MONDAY, 166 * 3600) for step in (1, 2)]
        ),
    )
    assert report("maintenance_windows", tables) == [("old", 6, 20, 7200)]
    assert report("maintenance_windows", tables, since=monday_at(2)) == [
        ("old", 6, 22, 0)
    ]


def test_successful_run_resolves_all_earlier_open_deadlines(report):
    runs = [
        (5, 3600, 1),
        (24, 60, 0),
        (30, 60, 0),
        (53, 3601, 1),
        (72, 60, 0),
        (79, 60, 0),
    ]
    tables = dict(
        job_history=with_ids(
            [make_log_row("A", 0, monday_at(hour), *rest) for hour, *rest in runs]
        ),
        job_deadlines=[
            dict(deadline_id=deadline_id, job_id="a", deadline_time=time)
            for deadline_id, time in enumerate([60000, 60000, None, 56000])
        ],
    )
    delivered_at = monday_at(54) + timedelta(seconds=1)
    assert report("deadline_attainment", tables, clock=monday_at(80)) == [
        ("A", monday_at(6), 1, monday_at(6), "met", 0),
        ("A", monday_at(30), 2, delivered_at, "late", 86_401),
        ("A", monday_at(54), 1, delivered_at, "late", 1),
        ("A", monday_at(78), 1, None, "undelivered", None),
    ]


def test_downstream_job_is_planned_past_midnight_and_only_once_in_a_cycle(report):
    tables = make_job_definitions(A=2, B=1) | dict(
        job_history=with_ids(make_successful_run("A", MONDAY, 7200, 3600)),
        job_schedules=[dict(schedule_id=1, job_id="A", active_start_time=230000)],
        job_deadlines=[dict(deadline_id=1, job_id="B", deadline_time=0)],
    )
    tables["job_steps"][1]["command"] = "sp_start_job 'Job B'"
    tables["job_steps"][2]["command"] = "sp_start_job 'Job A'"
    assert report("chain_timetable", tables, day=MONDAY.date()) == [
        ("A", monday_at(23), "A", monday_at(23), monday_at(26), True, None, None),
        (
            "A",
            monday_at(23),
            "B",
            monday_at(25),
            monday_at(25),
            False,
            monday_at(24),
            -3600,
        ),
    ]


def make_daily_runs(job: str, *durations: int) -> list[dict]:
    """Build log rows for one successful single-step run per day, starting on MONDAY."""
    return [
        row
        for day, n in enumerate(durations)
        for row in make_successful_run(job, monday_at(24 * day), n)
    ]


def make_restarted_run_tables() -> dict:
    """Build tables with an orphaned step, then failed, cancelled and successful attempts."""
    log = [
        make_log_row("A", 1, monday_at(0), 5),
        make_log_row("A", 1, monday_at(1), 10),
    ]
    log += [
        make_log_row("A", 2, monday_at(1), 5, status=2),
        make_log_row("A", 2, monday_at(1), 5, status=0),
    ]
    log += [make_log_row("A", 0, monday_at(1), 20, status=0)]
    log += [make_log_row("A", step, monday_at(2), 7, status=3) for step in (2, 0)]
    log += [make_log_row("A", step, monday_at(3), 3600) for step in (2, 0)]
    log += [make_log_row("A", 0, monday_at(5), 1)]
    return make_job_definitions(A=2) | dict(job_history=with_ids(log) * 2)


def test_attempt_includes_only_steps_at_or_after_its_start(report):
    columns = (
        "instance_id",
        "step_rows",
        "retry_rows",
        "first_step_id",
        "failed_step_id",
    )
    assert report("run_attempts", make_restarted_run_tables(), *columns) == [
        (5, 3, 1, 1, 2),
        (7, 1, 0, 2, None),
        (9, 1, 0, 2, None),
        (10, 0, 0, None, None),
    ]


def test_restarts_are_chained_until_a_run_succeeds(report):
    expected_chain = (5, "A", monday_at(1), monday_at(4), 3, 3627, 1)
    assert report("restart_chains", make_restarted_run_tables()) == [expected_chain]


def test_failure_streaks_ignore_cancelled_runs_and_leave_last_streak_open(report):
    log = [
        make_log_row("A", 0, monday_at(n), 1800, status)
        for n, status in enumerate([0, 3, 0, 1, 0])
    ]
    assert report("failure_streaks", dict(job_history=with_ids(log) * 2)) == [
        (1, "A", monday_at(0.5), 2, monday_at(3.5), 10800),
        (5, "A", monday_at(4.5), 1, None, None),
    ]


def test_reused_step_name_creates_new_version_and_ties_break_by_id(report):
    names = [(0, "load"), (1, "load"), (1, "copy"), (2, "load")]
    log = with_ids(
        [
            make_log_row("A", 1, monday_at(hour), 1, step_name=name)
            for hour, name in names
        ]
    )
    columns = "version", "step_name", "valid_from", "valid_to", "log_rows"
    assert report("step_name_versions", dict(job_history=log * 2), *columns) == [
        (1, "load", monday_at(0), monday_at(1), 2),
        (2, "copy", monday_at(1), monday_at(2), 1),
        (3, "load", monday_at(2), None, 1),
    ]


def test_finished_run_matches_nearest_outcome_and_picks_first_on_tie(report):
    finished_run = dict(
        session_id=1,
        start_execution_date=monday_at(0),
        stop_execution_date=monday_at(1),
    )
    log = with_ids(
        [make_log_row("A", 0, monday_at(0), seconds) for seconds in (3000, 3602, 3598)]
    )
    tables = dict(
        job_history=log, job_activity=[finished_run | dict(job_id=job) for job in "AB"]
    )
    assert report(
        "activity_log_check", tables, "job_id", "instance_id", "gap_seconds"
    ) == [
        ("A", 2, -2),
        ("B", None, None),
    ]


def test_abandoned_run_counts_steps_from_start_inclusive_to_restart_exclusive(report):
    sessions = [
        dict(session_id=n, agent_start_date=monday_at(hour))
        for n, hour in [(1, 0), (3, 5)]
    ]
    activity_rows = [
        dict(
            session_id=n,
            job_id=job,
            run_requested_date=monday_at(1),
            start_execution_date=monday_at(1),
        )
        for n, job in [(1, "A"), (2, "B"), (3, "C")]
    ]
    log = [make_log_row("A", 1, monday_at(hour), 10) for hour in (0.5, 1, 4, 5)]
    log = with_ids([*log, make_log_row("A", 1, monday_at(2), 10, status=0)])
    tables = dict(job_history=log * 2, sessions=sessions, job_activity=activity_rows)
    columns = "job_id", "restarted_at", "logged_steps", "logged_seconds"
    assert report("abandoned_runs", tables, *columns) == [
        ("A", monday_at(5), 2, 20),
        ("B", monday_at(5), 0, 0),
    ]


def test_job_with_success_ending_exactly_at_cutoff_is_not_stale(report):
    outcomes = [("A", 3600, 1), ("B", 3599, 1), ("C", 3600, 0)]
    log = with_ids(
        [
            make_log_row(job, 0, monday_at(0), seconds, status)
            for job, seconds, status in outcomes
        ]
    )
    tables = make_job_definitions(A=1, B=1, C=1, D=1, E=1) | dict(job_history=log)
    tables["jobs"][-1]["enabled"] = 0
    stale_jobs = report(
        "stale_jobs", tables, "job_id", "reason", clock=monday_at(14 * 24 + 1)
    )
    assert stale_jobs == [("B", "idle"), ("C", "failing"), ("D", "never_ran")]


def test_percentiles_are_observed_durations(report):
    tables = make_job_definitions(A=1) | dict(
        job_history=with_ids(make_daily_runs("A", 40, 10, 30, 20))
    )
    columns = (
        "step_id",
        "executions",
        "min_seconds",
        "p50_seconds",
        "p90_seconds",
        "max_seconds",
    )
    percentiles = report("duration_percentiles", tables, *columns)
    assert percentiles == [(0, 4, 10, 20, 40, 40), (1, 4, 10, 20, 40, 40)]


def test_rolling_baseline_uses_28_day_window_and_rounds_down(report):
    duration_by_day = {0: 10, 27: 15, 28: 100}
    log = [
        row
        for day, n in duration_by_day.items()
        for row in make_successful_run("A", monday_at(24 * day), n)
    ]
    columns = "baseline_date", "executions", "avg_duration_seconds"
    tables = make_job_definitions(A=1) | dict(job_history=with_ids(log))
    assert report("rolling_step_baselines", tables, *columns) == [
        (date(2024, 1, 1), 1, 10),
        (date(2024, 1, 28), 2, 12),
        (date(2024, 1, 29), 2, 57),
    ]


def test_outliers_exceed_five_deviations_and_require_ten_runs(report):
    log = make_daily_runs("A", *[60] * 7, 65, 66, 54) + make_daily_runs(
        "B", *[60] * 8, 999
    )
    tables = make_job_definitions(A=1, B=1) | dict(job_history=with_ids(log))
    outliers = report(
        "duration_outliers", tables, "job_id", "duration_seconds", "direction"
    )
    assert outliers == [("A", 54, "fast"), ("A", 66, "slow")]


def test_trend_requires_ten_runs_and_is_zero_for_constant_durations(report):
    log = (
        make_daily_runs("A", *range(10, 40, 3))
        + make_daily_runs("B", *[7] * 10)
        + make_daily_runs("C", *range(1, 10))
    )
    tables = make_job_definitions(A=1, B=1, C=1) | dict(job_history=with_ids(log))
    assert report("duration_trends", tables) == [
        ("A", 10, 23.5, pytest.approx(3)),
        ("B", 10, 7, 0),
    ]


def test_bottleneck_ties_break_by_step_id_and_zero_total_has_null_share(report):
    log = make_successful_run("A", MONDAY, 20, 40, 20, 20) + make_successful_run(
        "B", MONDAY, 0
    )
    tables = make_job_definitions(A=4, B=1) | dict(job_history=with_ids(log))
    assert report(
        "bottleneck_steps", tables, "job_id", "place", "step_id", "share"
    ) == [
        ("A", 1, 2, 0.4),
        ("A", 2, 1, 0.2),
        ("A", 3, 3, 0.2),
        ("B", 1, 1, None),
    ]


def test_walk_forward_forecast_uses_only_prior_runs(report):
    tables = make_job_definitions(A=1) | dict(
        job_history=with_ids(make_daily_runs("A", 10, 15, 5))
    )
    columns = "job_instance", "forecast_seconds", "error_seconds"
    errors = report("walk_forward_error", tables, *columns)
    assert errors == [(1, None, None), (2, 10, -5), (3, 12, 7)]


def test_concurrency_treats_run_end_as_exclusive(report):
    intervals = [("A", 0, 3 * 3600), ("B", 0.5, 900), ("C", 0.75, 900), ("D", 5, 0)]
    log = with_ids(
        [
            make_log_row(job, 0, monday_at(hour), seconds)
            for job, hour, seconds in intervals
        ]
    )
    assert report("concurrency_by_hour", dict(job_history=log * 2)) == [
        (monday_at(0), 3, 5400, 2, monday_at(0.5)),
        (monday_at(1), 1, 3600, 1, monday_at(1)),
        (monday_at(2), 1, 3600, 1, monday_at(2)),
    ]


def test_contention_counts_only_other_jobs_on_the_same_database(report):
    tables = make_job_definitions(A=1, B=1, C=1, D=1)
    for step, database in zip(tables["job_steps"], ["ops", "ops", "sales", None]):
        step["database_name"] = database
    starts = [("A", 0), ("A", 0.5), ("B", 0.5), ("B", 1.5), ("C", 0.5), ("D", 0.5)]
    tables["job_history"] = with_ids(
        [make_log_row(job, 1, monday_at(hour), 3600) for job, hour in starts]
    )
    contention = report("database_contention", tables, "instance_id", "others_active")
    assert contention == [(1, 0), (2, 1), (3, 2), (4, 0), (5, 0)]


def make_polled_run_tables() -> dict:
    """Build tables with step baselines of 90 and 180 seconds and polls of a 01:00-01:06 run."""
    started_at = monday_at(1) + timedelta(milliseconds=400)
    observations = [
        (started_at, 30, None),
        (started_at, 40, None),
        (started_at, 60, 1),
        (started_at, 300, 1),
        (started_at, 350, 2),
    ]
    unfinished_run = (monday_at(2), 3610, None)
    log, polls = [], []
    for job in "AB":
        log += make_successful_run(job, monday_at(0), 60, 120) + make_successful_run(
            job, monday_at(1), 120, 240
        )
        for start, offset_seconds, step in [*observations, unfinished_run]:
            poll_metadata = dict(
                polled_at=monday_at(1) + timedelta(seconds=offset_seconds),
                current_session_id=2,
            )
            polls.append(make_activity_row(job, start, step) | poll_metadata)
    tables = dict(
        job_history=with_ids(log), polls=polls * 2, excluded_jobs=[dict(job_id="b")]
    )
    return make_job_definitions(A=2, B=2) | tables


def test_eta_backtest_requires_an_estimate_and_an_actual_end_time(report):
    assert report("eta_backtest", make_polled_run_tables()) == [
        ("A", 4, 90.0, 60.0, -30.0, -60.0)
    ]


def test_unchanged_or_earlier_eta_is_not_counted_as_postponement(report):
    def monday_time(hour: int, minutes: int) -> datetime:
        return monday_at(hour) + timedelta(minutes=minutes)

    assert report("eta_drift", make_polled_run_tables()) == [
        (
            "A",
            monday_at(1) + timedelta(milliseconds=400),
            4,
            monday_time(1, 5),
            monday_time(1, 8),
            180,
            1,
        ),
        ("A", monday_at(2), 1, monday_time(2, 5), monday_time(2, 5), 0, 0),
    ]


def test_overdue_jobs_strictly_exceed_percentile_and_require_five_runs(report):
    twenty_durations = range(10, 201, 10)
    durations = dict(
        A=twenty_durations,
        B=twenty_durations,
        C=[10] * 4,
        D=[10] * 5,
        E=twenty_durations,
    )
    elapsed = dict(A=191, B=190, C=1000, D=11, E=200)
    tables = make_job_definitions(**dict.fromkeys(durations, 1)) | dict(
        job_history=with_ids(
            [row for job in durations for row in make_daily_runs(job, *durations[job])]
        ),
        job_activity=[
            make_activity_row(job, AS_OF_TIME - timedelta(seconds=n))
            for job, n in elapsed.items()
        ],
        sessions=TABLES["sessions"],
    )
    assert report("overdue_running_jobs", tables, clock=AS_OF_TIME) == [
        ("A", 191, 20, 190, 1),
        ("D", 11, 5, 10, 0),
        ("E", 200, 20, 190, 0),
    ]


def test_planned_load_sums_overlapping_runs_and_adds_no_runtime_without_baseline(
    report,
):
    starts = [("A", 3000), ("A", 3000), ("A", 10000), ("B", 5959)]
    schedules = [
        dict(schedule_id=schedule_id, job_id=job, active_start_time=time)
        for schedule_id, (job, time) in enumerate(starts)
    ]
    tables = dict(
        job_history=with_ids(make_daily_runs("A", 5400)), job_schedules=schedules
    )
    date_range = dict(first=MONDAY.date(), last=MONDAY.date())
    idle = [(monday_at(hour), 0, 0, 0) for hour in range(24)]
    busy = [
        (monday_at(0), 2, 1, 1800),
        (monday_at(1), 1, 0, 7200),
        (monday_at(2), 0, 0, 1800),
    ]
    assert (
        report("planned_load", make_job_definitions(A=1, B=1) | tables, **date_range)
        == busy + idle[3:]
    )
    assert report("planned_load", {}, **date_range) == idle


def test_schedule_adherence_allows_59_second_delay_and_treats_run_end_as_exclusive(
    report,
):
    hourly = dict(freq_subday_type=8, freq_subday_interval=1, active_end_time=50000)
    log = [
        make_log_row("A", 0, "2024-01-01 00:00:00", 10, status=0),
        make_log_row("A", 0, "2024-01-01 00:00:30", 10),
        make_log_row("A", 0, "2024-01-01 01:00:59", 0),
        make_log_row("A", 0, "2024-01-01 02:01:00", 3541),
        make_log_row("A", 0, "2024-01-01 03:30:00", 1800),
        make_log_row("A", 1, "2024-01-01 05:00:00", 10),
    ]
    schedules = [dict(schedule_id=1, job_id="a") | hourly]
    tables = make_job_definitions(A=1) | dict(
        job_history=with_ids(log) * 2, job_schedules=schedules
    )
    assert report(
        "schedule_adherence", tables, first=MONDAY.date(), today=date(2024, 1, 2)
    ) == [
        ("A", monday_at(0), "started", 0),
        ("A", monday_at(1), "started", 59),
        ("A", monday_at(2), "missed", None),
        ("A", monday_at(3), "busy", None),
        ("A", monday_at(4), "missed", None),
        ("A", monday_at(5), "missed", None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        *("eta_backtest", "eta_drift", "overdue_running_jobs", "schedule_adherence"),
        *("within_schedule", "job_history_detail", "job_drilldown", "deadline_odds"),
        *("duration_shifts", "overlapping_runs", "retry_payoff", "maintenance_windows"),
        *(
            "deadline_attainment",
            "chain_timetable",
            "restart_chains",
            "failure_streaks",
        ),
        *("step_name_versions", "activity_log_check", "abandoned_runs", "stale_jobs"),
        *(
            "duration_outliers",
            "bottleneck_steps",
            "concurrency_by_hour",
            "database_contention",
        ),
    ],
)
def test_empty_extracts_return_no_rows(report, name):
    assert report(name, {}) == []
