"""Queries that train models on earlier log data and evaluate them on a later holdout period."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.models import (
    clusters,
    duration,
    failure_risk,
    load_forecast,
    rebalance,
    remaining_time,
    root_causes,
)
from jobmart.models.store import StoredModel
from jobmart.queries.common import LOG_START, NEXT_WEEK_START, Source, open_history
from jobmart.sources.scratch import scratch_folder

TRAINING_CUTOFF = datetime(2024, 4, 1)
FORECAST_WEEK = datetime(2024, 4, 22)


def duration_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each holdout run's duration at its start, alongside the job-average baseline."""
    runs = open_history(spark, source).complete_job_runs
    model = _create_temp_model(spark)
    features = duration.fit_duration_model(runs, cutoff, model)
    return duration.predict_durations(features, cutoff, model)


def duration_interval_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compute an 80% prediction interval for each holdout run's duration."""
    runs = open_history(spark, source).complete_job_runs
    model = _create_temp_model(spark)
    features = duration.fit_duration_model(runs, cutoff, model)
    errors = duration.with_past_errors(duration.with_forecasts(features, model))
    duration.fit_intervals(errors, cutoff, model)
    return duration.predict_intervals(errors, cutoff, model)


def remaining_time_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict holdout runs' remaining time at each step start, alongside summed step averages."""
    history = open_history(spark, source)
    runs = history.of_complete_runs(history.job_runs)
    run_model = _create_temp_model(spark)
    step_model = _create_temp_model(spark)
    features = duration.fit_duration_model(runs, cutoff, run_model)
    forecasts = duration.with_forecasts(features, run_model)
    steps = remaining_time.step_features(history.step_runs, forecasts, cutoff)
    remaining_time.fit_remaining_time(steps, cutoff, step_model)
    return remaining_time.predict_remaining_time(steps, cutoff, step_model)


def failure_risk_model(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each holdout run's failure probability from features available at its start."""
    model = _create_temp_model(spark)
    features = failure_risk.risk_features(open_history(spark, source).log)
    failure_risk.fit_failure_risk(features, cutoff, model)
    return failure_risk.predict_failure_risk(features, cutoff, model)


def job_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group jobs into five clusters by run frequency, duration, variability and failures."""
    return clusters.job_profile_clusters(open_history(spark, source).log)


def hourly_load_forecast(
    spark: SparkSession,
    source: Source,
    since: datetime = LOG_START,
    cutoff: datetime = FORECAST_WEEK,
) -> DataFrame:
    """Forecast hourly run starts per job category for the week beginning at `cutoff`."""
    history = open_history(spark, source)
    return load_forecast.hourly_load_forecast(
        history.log, history.extracts.jobs, since, cutoff
    )


def failure_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Group failures and slowdowns into incidents and rank their likely root causes."""
    history = open_history(spark, source)
    extracts = history.extracts
    return root_causes.failure_root_causes(
        history.log,
        extracts.jobs,
        extracts.job_steps,
        history.launches,
        extracts.sessions,
    )


def schedule_rebalance(
    spark: SparkSession, source: Source, week_from: date = NEXT_WEEK_START
) -> DataFrame:
    """Propose start times that reduce peak load and database contention, keeping chains on time."""
    return rebalance.schedule_rebalance(open_history(spark, source), week_from)


def _create_temp_model(spark: SparkSession) -> StoredModel:
    return StoredModel(spark, scratch_folder(spark, "model"))
