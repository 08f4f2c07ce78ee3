"""Test the history pipeline stages against a hand-calculated example."""

from jobmart.operators import baselines, coverage, history
from jobmart.plans.history import History
from tests.builders import make_job_definitions, make_log_row
from tests.comparing import assert_df_equal, rows_of
from tests.worked_case import JOB_HISTORY, TABLES

EXPECTED_STEP_BASELINES = [
    ("A", 1, 2, 90),
    ("A", 2, 3, 220),
    ("A", 3, 2, 90),
    ("B", 1, 3, 1400),
]
EXPECTED_JOB_BASELINES = [("A", 2, 511, 0), ("B", 2, 1950, 0)]


def test_job_dim_excludes_jobs_without_steps(worked):
    assert rows_of(worked.job_dim, "job_id", "step_count") == [
        ("A", 3),
        ("B", 1),
        ("C", 2),
        ("E", 1),
    ]


def test_only_successful_runs_of_known_jobs_are_numbered(worked):
    runs = rows_of(worked.job_runs, "job_id", "job_instance", "duration_seconds")
    assert runs == [
        ("A", 1, 480),
        ("A", 2, 360),
        ("A", 3, 543),
        ("B", 1, 3600),
        ("B", 2, 301),
    ]


def test_step_on_run_boundary_is_assigned_to_both_runs(worked):
    counts = rows_of(worked.step_runs.groupBy("job_id", "job_instance").count())
    assert counts == [("A", 1, 3), ("A", 2, 2), ("A", 3, 4), ("B", 1, 2), ("B", 2, 1)]


def test_complete_runs_exclude_restarts_but_allow_repeated_steps(worked):
    complete_runs = rows_of(worked.complete_runs, "job_id", "job_instance")
    assert complete_runs == [("A", 1), ("A", 3), ("B", 1), ("B", 2)]


def test_baselines_computed_from_intermediate_stages(worked):
    assert (
        rows_of(history.step_baselines(worked.step_runs, worked.complete_runs))
        == EXPECTED_STEP_BASELINES
    )
    assert (
        rows_of(history.job_baselines(worked.job_runs, worked.complete_runs))
        == EXPECTED_JOB_BASELINES
    )


def test_baselines_computed_directly_from_log(worked, worked_profiles):
    assert rows_of(worked.step_baselines) == EXPECTED_STEP_BASELINES
    assert rows_of(worked.job_baselines) == EXPECTED_JOB_BASELINES
    profiles = baselines.profiles_from_baselines(
        worked.step_baselines, worked.job_baselines
    )
    assert rows_of(profiles) == rows_of(worked_profiles)


def test_strict_rule_counts_shared_step_twice_in_each_run(worked):
    coverage_df = worked.run_step_coverage
    assert rows_of(
        coverage_df, "job_id", "job_instance", "executed_steps", "duration_seconds"
    ) == [
        ("A", 1, 3, 480),
        ("A", 2, 2, 360),
        ("A", 3, 4, 543),
        ("B", 1, 3, 4202),
        ("B", 2, 2, 602),
    ]
    strict_baselines = coverage.step_baselines_strict(worked.step_runs, coverage_df)
    assert rows_of(strict_baselines) == [
        ("A", 1, 1, 120),
        ("A", 2, 1, 300),
        ("A", 3, 1, 60),
    ]


def test_runs_are_renumbered_when_old_rows_are_purged(extracts_of):
    runs = History(
        extracts_of(**TABLES | {"job_history": JOB_HISTORY[4:]})
    ).job_runs.where("job_id = 'A'")
    assert rows_of(runs, "job_instance", "duration_seconds") == [(1, 360), (2, 543)]


def test_adding_step_makes_all_earlier_runs_incomplete(extracts_of):
    updated_history = History(extracts_of(**TABLES | make_job_definitions(A=4, B=1)))
    assert rows_of(updated_history.job_baselines) == EXPECTED_JOB_BASELINES[1:]


def test_step_runs_ignore_duplicates_row_order_and_relogged_events(worked, extracts_of):
    relogged_row = make_log_row("A", 1, "2020-09-28 08:00:00", 999, instance_id=99)
    noisy_log = [relogged_row, *reversed(JOB_HISTORY), *[JOB_HISTORY[3]] * 500]
    assert_df_equal(
        History(extracts_of(**TABLES | {"job_history": noisy_log})).step_runs,
        worked.step_runs,
    )


def test_distinct_step_count_handles_step_ids_above_64(extracts_of):
    steps = [
        make_log_row("A", step, "2024-01-01", 0, instance_id=step)
        for step in (0, 1, 63, 64, 65, 129)
    ]
    source = History(extracts_of(**make_job_definitions(A=5), job_history=steps))
    assert rows_of(
        history.completed_step_counts(source.step_runs), "step_execution_count"
    ) == [(5,)]
