"""Predict a run's failure probability from its job's failure history as of the run's start."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, struct

from jobmart.codes import FAILED, SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import timestamp_lit
from jobmart.models.duration import is_training
from jobmart.models.store import StoredModel
from jobmart.models.track_record import DecayedSum, clamp, with_history_features
from jobmart.operators import ordered
from jobmart.operators.log import deduplicate_log, filter_outcomes
from jobmart.sources.scratch import materialize

_RECENT_DAYS = (2, 14)
# Number of runs at which a job's own failure rate has the same weight as the global rate.
_PRIOR_RUNS = 10
# Keeps probabilities strictly between 0 and 1, even if the training data has only one class.
_MAX_LOG_ODDS = 10.0


def risk_features(log: DataFrame) -> DataFrame:
    """Return each failed or successful run with its job's history features as of its start."""
    failed = (col("run_status") == FAILED).cast("int").alias("failed")
    runs = deduplicate_log(
        filter_outcomes(log, FAILED, SUCCEEDED),
        "job_id",
        "start_time",
        "end_time",
        failed,
    )
    features = with_history_features(
        runs,
        runs=ordered.total(1),
        failures=ordered.total("failed"),
        latest=ordered.cumulative_max(struct("end_time", "instance_id", "failed")),
        **{f"runs_{days}d": DecayedSum(1, days) for days in _RECENT_DAYS},
        **{f"failures_{days}d": DecayedSum("failed", days) for days in _RECENT_DAYS},
    )
    return materialize(features)


def fit_failure_risk(features: DataFrame, cutoff: datetime, model: StoredModel) -> None:
    """Fit and save a logistic regression on the runs that ended before the cutoff."""
    training = features.where(is_training(cutoff))
    global_rate = training.selectExpr(
        "(count_if(failed = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    model.remember(common_share=global_rate)
    model.fit(training, _model_features(global_rate), col("failed"), logistic=True)


def predict_failure_risk(
    features: DataFrame, cutoff: datetime, model: StoredModel
) -> DataFrame:
    """Return the `failed` label and failure probability of runs starting at or after the cutoff."""
    log_odds = model.score(_model_features(model.recall("common_share")))
    probability = 1 / (1 + exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    return features.where(col("start_time") >= timestamp_lit(cutoff)).select(
        "instance_id",
        "job_id",
        col("failed").cast("boolean"),
        probability.alias("failure_chance"),
    )


def _model_features(global_rate: float) -> dict[str, Column]:
    job_rate = (col("failures") + global_rate * _PRIOR_RUNS) / (
        col("runs") + _PRIOR_RUNS
    )
    failure_rates = {"own_share": job_rate} | {
        f"share_{days}d": (col(f"failures_{days}d") + job_rate)
        / (col(f"runs_{days}d") + 1)
        for days in _RECENT_DAYS
    }
    return {
        "latest_failed": coalesce_zero("latest.failed"),
        **{name: F.log(rate) for name, rate in failure_rates.items()},
    }
