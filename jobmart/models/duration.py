"""Predict a run's duration at its start time, with a prediction interval.

The target is ln(1 + seconds). The model estimates a global weekday effect, takes the job's
historical mean with that effect removed, and corrects it with a regression on the job's recent
drift and weekday sensitivity. `runs` holds completed runs: those that ended before the cutoff
are used for training, and those that start at or after it are scored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    expr,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from jobmart.functions.numbers import int_mean
from jobmart.functions.times import day_of, timestamp_lit
from jobmart.models.store import StoredModel
from jobmart.models.track_record import DecayedSum, clamp, with_history_features
from jobmart.operators import ordered
from jobmart.operators.history import RUN_KEYS
from jobmart.sources.scratch import materialize

_DRIFT_DAYS = (7, 28)
# Number of past errors at which a job's own spread and the global spread are weighted equally.
_SPREAD_PRIOR_RUNS = 4
# ln(1 + seconds) of the longest duration that the log can represent.
_MAX_LOG_SECONDS = 20.5


def to_duration(log_seconds: Column) -> Column:
    """Convert a prediction of ln(1 + seconds) to a finite, non-negative number of seconds."""
    return expm1(clamp(log_seconds, 0.0, _MAX_LOG_SECONDS))


def is_training(cutoff: datetime) -> Column:
    """Return whether a run ended before the cutoff."""
    return col("end_time") < timestamp_lit(cutoff)


def filter_scored_runs(forecasts: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep runs that start at or after the cutoff, for jobs with at least one training run."""
    return forecasts.where(col("start_time") >= timestamp_lit(cutoff)).dropna(
        subset="baseline_seconds"
    )


def fit_duration_model(
    runs: DataFrame, cutoff: datetime, model: StoredModel
) -> DataFrame:
    """Fit and store the model, returning `run_features` for all runs so scoring can reuse them."""
    runs = materialize(runs)
    weekday_effects = _weekday_effects(runs.where(is_training(cutoff)))
    model.remember(cutoff=cutoff.isoformat(), weekday_effects=weekday_effects)
    features = run_features(runs, model)
    train_df = features.where(is_training(cutoff)).dropna(subset="expected")
    model.fit(
        train_df, _correction_features(), log1p("duration_seconds") - col("expected")
    )
    return features


def run_features(runs: DataFrame, model: StoredModel) -> DataFrame:
    """Compute each run's `expected` log duration and correction features from its job's history."""
    cutoff = datetime.fromisoformat(model.recall("cutoff"))
    effect = lit(model.recall("weekday_effects"))[F.weekday(day_of("start_time"))]
    base_df = runs.select(
        *RUN_KEYS, "start_time", "end_time", "duration_seconds", effect.alias("effect")
    )
    deseasonalised = expr("log1p(duration_seconds) - effect")
    history_df = with_history_features(
        base_df,
        n=ordered.total(1),
        plain=ordered.total(deseasonalised),
        effects=ordered.total("effect"),
        effect_squares=ordered.total(expr("effect * effect")),
        products=ordered.total(deseasonalised * col("effect")),
        training_runs=ordered.total(is_training(cutoff).cast("int")),
        training_seconds=ordered.total(
            when(is_training(cutoff), col("duration_seconds"))
        ),
        **{f"n_{days}d": DecayedSum(1, days) for days in _DRIFT_DAYS},
        **{f"plain_{days}d": DecayedSum(deseasonalised, days) for days in _DRIFT_DAYS},
    ).selectExpr(
        "*", "try_divide(plain, n) AS level", "try_divide(effects, n) AS usual_effect"
    )

    # Adding 1 to each denominator shrinks corrections based on few runs towards zero.
    def compute_drift(days: int) -> Column:
        total = col(f"plain_{days}d")
        weight = col(f"n_{days}d")
        return ((total - weight * col("level")) / (weight + 1)).alias(f"drift_{days}d")

    sensitivity = (
        "(products - effects * level) / (effect_squares - effects * usual_effect + 1)"
    )
    return materialize(
        history_df.select(
            *base_df.columns,
            int_mean("training_seconds", "training_runs").alias("baseline_seconds"),
            expr("level + effect AS expected"),
            expr("effect - usual_effect AS weekday"),
            expr(f"(effect - usual_effect) * {sensitivity} AS own_weekday"),
            *map(compute_drift, _DRIFT_DAYS),
        )
    )


def with_forecasts(features: DataFrame, model: StoredModel) -> DataFrame:
    """Add the stored model's `forecast` of ln(1 + seconds); null for a job's first run."""
    return features.withColumn(
        "forecast", col("expected") + model.score(_correction_features())
    )


def predict_durations(
    features: DataFrame, cutoff: datetime, model: StoredModel
) -> DataFrame:
    """Return the actual, baseline (job average) and predicted seconds for each scored run."""
    return filter_scored_runs(with_forecasts(features, model), cutoff).select(
        *RUN_KEYS,
        "duration_seconds",
        "baseline_seconds",
        to_duration(col("forecast")).alias("predicted_seconds"),
    )


def with_past_errors(forecasts: DataFrame) -> DataFrame:
    """Add each run's `error`, plus the count and sum of its job's earlier absolute errors."""
    errors = forecasts.withColumn("error", expr("log1p(duration_seconds) - forecast"))
    columns = (
        *RUN_KEYS,
        "start_time",
        "end_time",
        "duration_seconds",
        "baseline_seconds",
        "forecast",
    )
    return materialize(
        with_history_features(
            errors.dropna(subset="error").select(*columns, "error"),
            errors=ordered.total(1),
            error_size=ordered.total(F.abs("error")),
        )
    )


def fit_intervals(
    errors: DataFrame, cutoff: datetime, model: StoredModel, coverage: float = 0.8
) -> None:
    """Fit the error quantiles for the target `coverage`, as multiples of a job's smoothed error."""
    train_df = errors.where(is_training(cutoff))
    global_mae = train_df.agg(avg(F.abs("error"))).first()[0] or 0.0
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    multiples = percentile_approx(
        try_divide("error", _smoothed_error(global_mae)), quantiles, 1000
    )
    model.remember(
        common_error=global_mae, multiples=train_df.agg(multiples).first()[0] or [0, 0]
    )


def predict_intervals(
    errors: DataFrame, cutoff: datetime, model: StoredModel
) -> DataFrame:
    """Return the actual duration and prediction interval, in seconds, for each scored run."""
    smoothed_mae = _smoothed_error(model.recall("common_error"))
    low, high = (
        to_duration(col("forecast") + smoothed_mae * m)
        for m in model.recall("multiples")
    )
    return filter_scored_runs(errors, cutoff).select(
        *RUN_KEYS,
        "duration_seconds",
        low.alias("low_seconds"),
        high.alias("high_seconds"),
    )


def _smoothed_error(global_mae: float) -> Column:
    smoothed_sum = col("error_size") + global_mae * _SPREAD_PRIOR_RUNS
    return smoothed_sum / (col("errors") + _SPREAD_PRIOR_RUNS)


def _correction_features() -> dict[str, Column]:
    names = ["weekday", "own_weekday", *(f"drift_{days}d" for days in _DRIFT_DAYS)]
    return {name: col(name) for name in names}


def _weekday_effects(train_df: DataFrame) -> list[float]:
    """Estimate each weekday's deviation from the per-job mean log duration, Monday to Sunday.

    Only jobs that run on more than one weekday contribute.
    """
    weekday_deviations = (
        train_df.groupBy("job_id", F.weekday(day_of("start_time")).alias("weekday"))
        .agg(avg(log1p("duration_seconds")).alias("mean"))
        .selectExpr(
            "weekday",
            "mean - avg(mean) OVER (PARTITION BY job_id) AS excess",
            "count(*) OVER (PARTITION BY job_id) - 1 AS other_days",
        )
    )
    effect = expr("sum(excess * other_days) / (sum(other_days) + 1)")
    effects = dict(weekday_deviations.groupBy("weekday").agg(effect).collect())
    return [effects.get(weekday, 0.0) for weekday in range(7)]
