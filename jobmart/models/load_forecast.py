"""Forecast hourly run starts per job category for the next week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import (
    HOUR,
    WEEK,
    add_seconds,
    timestamp_lit,
    seconds_between,
)
from jobmart.operators.log import deduplicate_log, filter_outcomes
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize

_WEEK_HOURS = WEEK // HOUR
# Candidate values for the weight of a week relative to the following week.
_DECAY_FACTORS = [0.3, 0.5, 0.7, 0.85, 0.99]
_VALIDATION_WEEKS = 3


def hourly_load_forecast(
    log: DataFrame, jobs: DataFrame, training_start: datetime, cutoff: datetime
) -> DataFrame:
    """Return actual, baseline and predicted starts for the 168 hours from the cutoff.

    The cutoff must be on the hour. Each prediction is the exponentially weighted mean of the same
    hour of the week since `training_start`. Each category uses the decay factor with the lowest
    error on its last training weeks.
    """
    training_hours = (cutoff - training_start) // timedelta(hours=1)
    hour = floor(seconds_between(timestamp_lit(cutoff), "start_time") / HOUR).alias(
        "hour"
    )
    runs = deduplicate_log(filter_outcomes(log), "job_id", hour).where(
        col("hour").between(-training_hours, _WEEK_HOURS - 1)
    )
    hourly_starts = materialize(
        lookup(runs, jobs, ["job_id"]).groupBy("category_name", "hour").count()
    )
    training = hourly_starts.where("hour < 0")

    baseline = training.groupBy("category_name").agg(
        (F.sum("count") / training_hours).alias("average")
    )
    forecast_hours = explode(sequence(lit(0), lit(_WEEK_HOURS - 1))).alias("hour")
    return (
        jobs.select("category_name")
        .distinct()
        .join(baseline, "category_name", "left")
        .select("*", forecast_hours)
        .join(hourly_starts, ["category_name", "hour"], "left")
        .join(
            _predict_hourly_starts(training, training_hours),
            ["category_name", "hour"],
            "left",
        )
        .select(
            "category_name",
            add_seconds(timestamp_lit(cutoff), col("hour") * HOUR).alias("hour_start"),
            coalesce_zero("count").alias("actual_starts"),
            coalesce_zero("average").alias("baseline_starts"),
            coalesce_zero("predicted").alias("predicted_starts"),
        )
    )


def _predict_hourly_starts(training: DataFrame, training_hours: int) -> DataFrame:
    """Return `predicted` starts per category and forecast `hour`; training hours are negative.

    Validation weeks are backtested with the same method, each using only the hours before it.
    """
    candidate_predictions = materialize(
        training.withColumn("memory", explode(lit(_DECAY_FACTORS)))
        .selectExpr("*", f"explode(sequence(0, {_VALIDATION_WEEKS})) AS weeks_back")
        .selectExpr(
            "*", f"pmod(hour, {_WEEK_HOURS}) - weeks_back * {_WEEK_HOURS} AS target"
        )
        .selectExpr("*", f"(target - hour) div {_WEEK_HOURS} AS age")
        .where("age >= 0")
        .groupBy("category_name", "memory", "target")
        .agg(
            expr("sum(if(age > 0, count * pow(memory, age - 1), 0)) AS faded"),
            expr("sum(if(age = 0, count, 0)) AS actual"),
        )
        .selectExpr(
            "*", f"(target + {training_hours}) div {_WEEK_HOURS} AS weeks_known"
        )
        .selectExpr(
            "*",
            "try_divide(faded * (1 - memory), 1 - pow(memory, weeks_known)) AS predicted",
        )
    )
    best_decay_factors = (
        candidate_predictions.groupBy("category_name", "memory")
        .agg(expr("sum(if(target < 0, abs(predicted - actual), 0)) AS error"))
        .groupBy("category_name")
        .agg(expr("min(struct(round(error, 6), memory)).memory AS memory"))
    )
    predictions = candidate_predictions.join(
        best_decay_factors, ["category_name", "memory"]
    ).where("target >= 0")
    return predictions.selectExpr("category_name", "target AS hour", "predicted")
