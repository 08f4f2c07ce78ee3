"""Check that approximate aggregates stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from jobmart.queries.durations import approx_step_percentiles
from jobmart.queries.failures import approx_frequent_errors
from jobmart.queries.load import approx_active_jobs
from tests.builders import write_extracts
from tests.comparing import expected_rows, rows_of


@pytest.fixture(params=["messy", "sample"])
def source(request, messy_source, data_dir):
    return messy_source if request.param == "messy" else str(data_dir / "sf0.01")


def test_approx_percentiles_are_observed_durations_within_rank_error(spark, source):
    log, jobs = (
        expected_rows(source, name).to_pandas()
        for name in ("decode_history", "defined_jobs")
    )
    steps = log.query("step_id > 0 and run_status == 1").merge(jobs, on="job_id")
    weeks = steps.start_time.map(lambda time: time.date() - timedelta(time.weekday()))
    groups = dict(list(steps.groupby(["category_name", weeks]).duration_seconds))

    estimates = rows_of(approx_step_percentiles(spark, source))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for category, week, row_count, *percentiles in estimates:
        durations = groups[category, week].to_numpy()
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in durations
            assert np.sum(durations <= value) >= (quantile - 0.005) * row_count - 1
            assert np.sum(durations < value) <= (quantile + 0.005) * row_count + 1


def test_approx_active_job_counts_are_within_five_percent(spark, source):
    log = expected_rows(source, "decode_history").to_pandas()
    days = log.start_time.dt.date

    estimates = rows_of(approx_active_jobs(spark, source))
    assert {row[0]: row[1] for row in estimates} == days.value_counts().to_dict()
    for day, _, *approx_counts in estimates:
        for window_days, approx_count in zip((1, 7, 28), approx_counts):
            exact_count = log.job_id[
                (days <= day) & (days > day - timedelta(window_days))
            ].nunique()
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_frequent_errors_include_all_frequent_and_no_rare_signatures(
    spark, source
):
    exact_counts = (
        expected_rows(source, "error_signatures")
        .to_pandas()
        .set_index("signature")
        .occurrences
    )
    total = exact_counts.sum()

    estimates = rows_of(approx_frequent_errors(spark, source))
    assert set(exact_counts.index[exact_counts >= 0.01 * total]) <= {
        signature for signature, _, _ in estimates
    }
    for signature, estimate, total_rows in estimates:
        assert total_rows == total
        assert exact_counts[signature] >= 0.005 * total
        assert abs(estimate - exact_counts[signature]) <= 0.005 * total


def test_approx_frequent_errors_returns_no_rows_for_empty_input(spark, tmp_path):
    assert approx_frequent_errors(spark, write_extracts(tmp_path)).isEmpty()
