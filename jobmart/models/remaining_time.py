"""Predict a run's remaining time at the start of each of its steps.

The sum of the remaining steps' average durations is scaled by the duration model's forecast for
the run, then corrected by a regression on the run's pace so far.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, log, log1p, when

from jobmart.functions.numbers import coalesce_zero, int_mean
from jobmart.functions.times import seconds_between
from jobmart.models.duration import is_training, filter_scored_runs, to_duration
from jobmart.models.store import StoredModel
from jobmart.models.track_record import clamp
from jobmart.operators.history import RUN_KEYS, join_runs
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize

# Smoothing term added to elapsed and expected time, so the first seconds don't dominate the pace.
_PACE_PRIOR_SECONDS = 5


def step_features(
    step_runs: DataFrame, forecasts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each step of a forecast run with its remaining time and training-set baselines."""
    step_keys = ["job_id", "step_id"]
    runs = forecasts.select(
        *RUN_KEYS, "start_time", "end_time", "baseline_seconds", "forecast"
    )
    steps = step_runs.selectExpr(
        *RUN_KEYS, "step_id", "start_time AS step_start", "duration_seconds"
    )
    steps = materialize(join_runs(steps, runs))

    training_duration = when(is_training(cutoff), col("duration_seconds"))
    job_window = Window.partitionBy("job_id")
    averages = (
        steps.groupBy(*step_keys)
        .agg(
            coalesce_zero(
                int_mean(F.sum(training_duration), count(training_duration))
            ).alias("usual")
        )
        .select(
            *step_keys,
            F.sum("usual")
            .over(job_window.orderBy(desc("step_id")))
            .alias("usual_left"),
            F.sum("usual").over(job_window).alias("usual_total"),
        )
    )
    return lookup(steps, averages, step_keys).withColumns(
        {
            "remaining_seconds": seconds_between("step_start", "end_time").cast("int"),
            "stretch": expr("forecast - log1p(usual_total)"),
        }
    )


def fit_remaining_time(steps: DataFrame, cutoff: datetime, model: StoredModel) -> None:
    """Fit and save the residual correction model on the steps of training runs."""
    training = steps.where(is_training(cutoff)).dropna(subset="forecast")
    model.fit(
        training,
        _correction_features(),
        log1p("remaining_seconds") - _scaled_log_remaining(),
    )


def predict_remaining_time(
    steps: DataFrame, cutoff: datetime, model: StoredModel
) -> DataFrame:
    """Return the actual, baseline and predicted remaining time for each step of the scored runs."""
    return filter_scored_runs(steps, cutoff).select(
        *RUN_KEYS,
        "step_id",
        col("step_start").alias("start_time"),
        "remaining_seconds",
        col("usual_left").alias("baseline_seconds"),
        to_duration(
            _scaled_log_remaining() + model.score(_correction_features())
        ).alias("predicted_seconds"),
    )


def _scaled_log_remaining() -> Column:
    return expr("log1p(usual_left * exp(stretch))")


def _correction_features() -> dict[str, Column]:
    elapsed = seconds_between("start_time", "step_start") + _PACE_PRIOR_SECONDS
    expected = expr("(usual_total - usual_left) * exp(stretch)") + _PACE_PRIOR_SECONDS
    pace = log(elapsed / expected)
    progress = expr("1 - (usual_left + 1) / (usual_total + 1)")
    # Very short steps, such as launches, take a second or two regardless of the run's pace.
    is_brief = expr(f"{_PACE_PRIOR_SECONDS} / (usual_left + {_PACE_PRIOR_SECONDS})")
    return {
        "progress": progress,
        "pace": pace,
        "mild_pace": clamp(pace, -0.5, 0.5),
        "proven_pace": pace * progress,
        "is_brief": is_brief,
        "brief_pace": is_brief * pace,
        "brief_stretch": is_brief * col("stretch"),
    }
