"""Tests that models outperform naive baselines on held-out runs without data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from jobmart.models import duration, failure_risk
from jobmart.models.rebalance import ShiftLimits, schedule_rebalance, is_improving
from jobmart.models.store import StoredModel
from jobmart.operators.log import decode
from jobmart.plans.history import History
from jobmart.queries import models
from jobmart.queries.models import TRAINING_CUTOFF
from tests.builders import (
    make_successful_run,
    make_job_definitions,
    make_df,
    make_log_row,
    with_ids,
    write_extracts,
)
from tests.comparing import assert_df_equal, expected_rows, rows_of


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def training_and_scored(source):
    runs, complete_runs = (
        expected_rows(source, name).to_pandas()
        for name in ("job_runs", "complete_runs")
    )
    runs = runs.merge(complete_runs)
    train_runs = runs[runs.end_time < TRAINING_CUTOFF]
    return (
        train_runs,
        runs[
            (runs.start_time >= TRAINING_CUTOFF) & runs.job_id.isin(train_runs.job_id)
        ],
    )


def mean_absolute_log_error(predicted, actual):
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


def rows_match(actual, expected, *columns):
    return sorted(zip(*(actual[c] for c in columns))) == sorted(
        zip(*(expected[c] for c in columns))
    )


def test_duration_model_outperforms_job_average(spark, source, training_and_scored):
    train_runs, test_runs = training_and_scored
    averages = train_runs.groupby("job_id").duration_seconds.mean().astype(int)
    expected = test_runs.assign(baseline_seconds=test_runs.job_id.map(averages))

    result = models.duration_model(spark, source).toPandas()
    assert rows_match(
        result,
        expected,
        "job_id",
        "job_instance",
        "duration_seconds",
        "baseline_seconds",
    )
    actual = result.duration_seconds
    assert mean_absolute_log_error(
        result.predicted_seconds, actual
    ) < 0.75 * mean_absolute_log_error(result.baseline_seconds, actual)


def test_remaining_time_model_outperforms_sum_of_step_averages(
    spark, source, training_and_scored
):
    run_keys = ["job_id", "job_instance"]
    steps = expected_rows(source, "step_runs").to_pandas().drop(columns="end_time")
    train_steps, expected = (
        steps.merge(runs[[*run_keys, "end_time"]]) for runs in training_and_scored
    )
    averages = (
        train_steps.groupby(["job_id", "step_id"]).duration_seconds.mean().astype(int)
    )
    averages_by_job = {
        job: list(group.droplevel(0).items())
        for job, group in averages.groupby(level=0)
    }
    expected["remaining_seconds"] = (
        expected.end_time - expected.start_time
    ).dt.total_seconds()
    expected["baseline_seconds"] = [
        sum(
            seconds
            for step_id, seconds in averages_by_job[job]
            if step_id >= current_step_id
        )
        for job, current_step_id in zip(expected.job_id, expected.step_id)
    ]

    result = models.remaining_time_model(spark, source).toPandas()
    assert rows_match(result, expected, *result.columns.drop("predicted_seconds"))
    actual = result.remaining_seconds
    assert mean_absolute_log_error(
        result.predicted_seconds, actual
    ) < 0.85 * mean_absolute_log_error(result.baseline_seconds, actual)


def test_prediction_intervals_have_80_percent_coverage_and_outperform_job_deciles(
    spark, source, training_and_scored
):
    train_runs, test_runs = training_and_scored
    result = models.duration_interval_model(spark, source).toPandas()
    assert rows_match(result, test_runs, "job_id", "job_instance", "duration_seconds")
    assert result.low_seconds.between(0, result.high_seconds).all()
    assert (
        0.75
        < result.duration_seconds.between(
            result.low_seconds, result.high_seconds
        ).mean()
        < 0.85
    )

    def interval_score(low, high):
        low, high, actual = map(np.log1p, (low, high, result.duration_seconds))
        return (high - low + 10 * np.abs(actual - actual.clip(low, high))).mean()

    train_durations = train_runs.groupby("job_id").duration_seconds
    deciles = (
        result.job_id.map(train_durations.agg(np.quantile, q, method="inverted_cdf"))
        for q in (0.1, 0.9)
    )
    assert interval_score(
        result.low_seconds, result.high_seconds
    ) < 0.85 * interval_score(*deciles)


def test_failure_risk_model_outperforms_base_rate(spark, source):
    runs = (
        expected_rows(source, "decode_history")
        .to_pandas()
        .query("step_id == 0 and run_status < 2")
    )
    runs = runs.assign(failed=runs.run_status == 0)

    result = models.failure_risk_model(spark, source).toPandas()
    assert rows_match(
        result,
        runs[runs.start_time >= TRAINING_CUTOFF],
        "instance_id",
        "job_id",
        "failed",
    )
    assert result.failure_chance.between(0, 1, inclusive="neither").all()

    def log_loss(probability):
        return -np.log(np.where(result.failed, probability, 1 - probability)).mean()

    assert log_loss(result.failure_chance) < 0.92 * log_loss(
        runs.failed[runs.end_time < TRAINING_CUTOFF].mean()
    )


def test_clusters_are_compact(spark, source):
    result = (
        models.job_profile_clusters(spark, source)
        .toPandas()
        .set_index("job_id")
        .sort_index()
    )
    runs = expected_rows(source, "decode_history").to_pandas().query("step_id == 0")
    jobs = runs.assign(
        length=np.log1p(runs.duration_seconds), failed=runs.run_status == 0
    ).groupby("job_id")
    features = np.c_[
        np.log(jobs.size()),
        jobs.length.mean(),
        jobs.length.agg(np.ptp),
        jobs.failed.mean(),
    ]
    features = features[jobs.size() >= 5]
    np.testing.assert_allclose(result.drop(columns="cluster"), features, atol=1e-9)

    scaled = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [scaled[result.cluster == label].mean(0) for label in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(-1)
    assert (distances.argmin(1) == result.cluster).mean() > 0.95
    assert (
        distances[np.arange(len(scaled)), result.cluster].sum()
        < 0.55 * (scaled**2).sum()
    )


def test_load_forecast_outperforms_hourly_average(spark, source):
    log, jobs = (
        expected_rows(source, name).to_pandas()
        for name in ("decode_history", "defined_jobs")
    )
    start_times = log.query("step_id == 0").merge(jobs, on="job_id").start_time
    week_start = models.FORECAST_WEEK

    result = models.hourly_load_forecast(spark, source).toPandas()
    assert len(result) == 168 * jobs.category_name.nunique()
    assert (
        result.actual_starts.sum()
        == start_times.between(week_start, week_start + timedelta(7), "left").sum()
    )
    train_run_count = start_times.between(
        datetime(2024, 1, 1), week_start, "left"
    ).sum()
    assert result.baseline_starts.sum() == pytest.approx(train_run_count / 16)
    errors = (
        result[["predicted_starts", "baseline_starts"]]
        .sub(result.actual_starts, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_starts < 0.6 * errors.baseline_starts


def test_predictions_have_no_leakage_from_current_or_unfinished_runs(spark, tmp_path):
    def fit_and_predict(model_path, test_durations):
        start_times = [
            TRAINING_CUTOFF + timedelta(days) for days in (*range(-30, 1), 0, 0)
        ]
        durations = [100 + 37 * n % 50 for n in range(30)] + test_durations
        runs_df = make_df(
            spark,
            [
                ("A", n, s, s + timedelta(seconds=d), d)
                for n, (s, d) in enumerate(zip(start_times, durations))
            ],
            "job_id string, job_instance bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
            "duration_seconds int",
        )
        duration.fit_duration_model(
            runs_df, TRAINING_CUTOFF, StoredModel(spark, model_path)
        )
        loaded_model = StoredModel(spark, model_path)
        predictions_df = duration.predict_durations(
            duration.run_features(runs_df, loaded_model), TRAINING_CUTOFF, loaded_model
        )
        return predictions_df.drop("duration_seconds").toArrow()

    short_run_predictions = fit_and_predict(f"{tmp_path}/brief", [0, 0, 5])
    assert short_run_predictions.num_rows == 3
    assert_df_equal(
        short_run_predictions, fit_and_predict(f"{tmp_path}/long", [9000, 400_000, 70])
    )


@pytest.mark.parametrize("training_runs", [0, 5])
def test_predicts_failure_risk_without_failures_in_training_data(
    spark, extracts_of, tmp_path, training_runs
):
    rows = [
        make_log_row("A", 0, TRAINING_CUTOFF - timedelta(n + 1), 5)
        for n in range(training_runs)
    ]
    rows.append(make_log_row("NEW", 0, TRAINING_CUTOFF, 0, status=0))
    log_df = decode(extracts_of(job_history=with_ids(rows)).job_history)
    features_df = failure_risk.risk_features(log_df)
    model = StoredModel(spark, str(tmp_path))
    failure_risk.fit_failure_risk(features_df, TRAINING_CUTOFF, model)
    [(_, job, failed, probability)] = rows_of(
        failure_risk.predict_failure_risk(features_df, TRAINING_CUTOFF, model)
    )
    assert (job, failed) == ("NEW", True) and 0 < probability <= 0.5


def test_identifies_root_causes_of_synthetic_incidents(spark, tmp_path):
    def make_start_time(day_offset):
        return datetime(2024, 1, 1, 3) + timedelta(day_offset)

    tables = make_job_definitions(**{f"J{n}": 1 for n in range(12)})
    for index, step in enumerate(tables["job_steps"]):
        step["database_name"] = "shared" if index < 4 else f"own{index}"
    tables["job_steps"][4]["command"] = "sp_start_job 'Job J5'; sp_start_job 'Job J6'"
    tables["jobs"][7]["date_modified"] = make_start_time(30) - timedelta(minutes=5)
    failed_jobs_by_day = {
        10: [0, 1, 2],
        20: [4, 5, 6],
        30: [7],
        31: [7],
        32: [7],
        40: range(7, 12),
        50: [9],
    }
    log_rows = [
        make_log_row(
            f"J{n}",
            1,
            make_start_time(d),
            9000 if (d, n) == (10, 3) else 60,
            int(n not in failed_jobs_by_day.get(d, [])),
        )
        for d in range(90)
        for n in range(12)
    ]
    sessions = [
        dict(session_id=7, agent_start_date=make_start_time(40) - timedelta(minutes=10))
    ]
    source = write_extracts(
        tmp_path, **tables, job_history=with_ids(log_rows), sessions=sessions
    )

    top_causes_df = models.failure_root_causes(spark, source).where("cause_rank = 1")
    columns = ("started_at", "cause_kind", "cause", "jobs", "failures", "slowdowns")
    assert rows_of(top_causes_df, *columns) == [
        (make_start_time(10), "database", "shared", 4, 3, 1),
        (make_start_time(20), "upstream_job", "J4", 3, 3, 0),
        (make_start_time(30), "edit", "J7", 1, 3, 0),
        (make_start_time(40), "restart", "7", 5, 5, 0),
    ]


def test_rebalancing_reduces_peak_concurrency_and_meets_chain_deadlines(extracts_of):
    durations = {f"J{n}": 900 for n in range(40)} | {"PARENT": 900, "CHILD": 5 * 3600}
    tables = make_job_definitions(**dict.fromkeys(durations, 1))
    for step in tables["job_steps"]:
        step["database_name"] = "ops"
        step["command"] = (
            "sp_start_job 'Job CHILD'" if step["job_id"] == "PARENT" else None
        )
    log_rows = [
        row
        for job, n in durations.items()
        for row in make_successful_run(job, datetime(2024, 1, 1), n)
    ]
    schedules = [
        dict(schedule_id=index, job_id=job, active_start_time=20000)
        for index, job in enumerate(list(durations)[:-1])
    ]
    history = History(
        extracts_of(**tables, job_history=with_ids(log_rows), job_schedules=schedules)
    )

    plan = schedule_rebalance(
        history, date(2024, 5, 1), ShiftLimits(max_shift=2 * 3600)
    ).toPandas()
    assert len(plan) == 41 and (plan.slack_seconds >= 0).all()
    assert plan.proposed_start_time.between(0, 40000).all()
    parent = plan.set_index("job_id").loc["PARENT"]
    assert parent.chain_seconds == 5 * 3600 and parent.shift_seconds <= 0

    start_counts = plan.shift_seconds.value_counts()
    expected_peak = (start_counts + (start_counts.index >= parent.shift_seconds)).max()
    assert (parent.peak_runs_before, parent.peak_runs_after) == (42, expected_peak)
    assert expected_peak <= 7 and parent.contention_after < parent.contention_before / 4


def test_rebalancing_continues_until_convergence():
    decreasing_costs = [0.99**iteration for iteration in range(100)]
    assert is_improving(decreasing_costs, 0.01) and is_improving([9, 5, 5, 5], 0.01)
    assert not is_improving([9, 5, 5, 5, 4.99], 0.01)
