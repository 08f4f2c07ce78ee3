"""Accuracy of completion forecasts, and detection of jobs running longer than usual.

`estimates` is the result of `captures.capture_estimates`; `runs` holds the complete runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, min_by, struct

from jobmart.codes import SUCCEEDED
from jobmart.functions.numbers import coalesce_zero, int_mean
from jobmart.functions.times import (
    add_seconds,
    round_to_minute,
    seconds_between,
    truncate_to_second,
)
from jobmart.operators import ordered
from jobmart.operators.activity import job_average_estimate
from jobmart.operators.captures import OBSERVED_RUN_KEY
from jobmart.operators.history import RUN_KEYS
from jobmart.operators.log import filter_outcomes
from jobmart.operators.quantiles import exact_percentiles
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize


def eta_backtest(estimates: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the mean absolute error and bias of the step- and job-level forecasts per job."""
    successes = filter_outcomes(log, SUCCEEDED).groupBy("job_id", "start_time")
    actuals = successes.agg(F.max("end_time").alias("real_end"))
    forecasts = estimates.dropna(subset="EstimatedCompletion").withColumn(
        "start_time", truncate_to_second("start_execution_date")
    )
    errors = lookup(forecasts, actuals, ["job_id", "start_time"]).select(
        "job_id",
        seconds_between("real_end", "EstimatedCompletion").alias("step_error"),
        seconds_between("real_end", job_average_estimate()).alias("job_error"),
    )
    return errors.groupBy("job_id").agg(
        count("*").alias("forecasts"),
        avg(F.abs("step_error")).alias("step_mae"),
        avg(F.abs("job_error")).alias("job_mae"),
        avg("step_error").alias("step_bias"),
        avg("job_error").alias("job_bias"),
    )


def walk_forward_error(runs: DataFrame) -> DataFrame:
    """Compute each run's job-average forecast and its error, using only prior runs."""
    prior_totals = ordered.with_cumulative_aggregates(
        runs.select(*RUN_KEYS, "duration_seconds"),
        ["job_id"],
        ["job_instance"],
        earlier_runs=ordered.total(1, inclusive=False),
        earlier_seconds=ordered.total("duration_seconds", inclusive=False),
    )
    return (
        prior_totals.withColumn(
            "forecast_seconds", int_mean("earlier_seconds", "earlier_runs")
        )
        .withColumn("error_seconds", expr("forecast_seconds - duration_seconds"))
        .drop("earlier_seconds")
    )


def eta_drift(estimates: DataFrame) -> DataFrame:
    """Measure how each observed run's ETA changed between its first and last capture."""
    etas = estimates.select(
        *OBSERVED_RUN_KEY, "polled_at", col("EstimatedCompletion").alias("eta")
    )
    previous = ordered.cumulative_max(struct("polled_at", "eta"), inclusive=False)
    first_eta = min_by("eta", "polled_at")
    last_eta = max_by("eta", "polled_at")
    return (
        ordered.with_cumulative_aggregates(
            etas.dropna(), OBSERVED_RUN_KEY, ["polled_at"], previous=previous
        )
        .groupBy(*OBSERVED_RUN_KEY)
        .agg(
            count("*").alias("estimates"),
            first_eta.alias("first_estimate"),
            last_eta.alias("last_estimate"),
            seconds_between(first_eta, last_eta).alias("slip_seconds"),
            expr("count_if(eta > previous.eta) AS postponements"),
        )
    )


def overdue_running_jobs(
    running_jobs: DataFrame, runs: DataFrame, as_of: Column, min_runs: int = 5
) -> DataFrame:
    """Return running jobs whose elapsed time exceeds the p95 duration of their complete runs."""
    elapsed = (
        seconds_between("start_execution_date", as_of)
        .cast("int")
        .alias("CurrentDuration")
    )
    keys = ["job_id", "CurrentDuration"]
    past_runs = lookup(runs, running_jobs.select("job_id", elapsed), ["job_id"])
    past_runs = materialize(past_runs.select(*keys, "duration_seconds"))
    longer_run_counts = past_runs.groupBy(*keys).agg(
        expr("count_if(duration_seconds > CurrentDuration) AS longer_runs")
    )
    return (
        exact_percentiles(past_runs, keys, "duration_seconds", p95_seconds=95)
        .where(f"n >= {min_runs} AND CurrentDuration > p95_seconds")
        .join(longer_run_counts, keys)
        .selectExpr(
            *keys, "CAST(n AS INT) AS ExecutionCount", "p95_seconds", "longer_runs"
        )
    )


def deadline_odds(
    running_jobs: DataFrame, runs: DataFrame, as_of: Column, deadline: Column
) -> DataFrame:
    """Estimate each running job's probability of meeting a deadline and its median completion time.

    A plain average ignores elapsed time, so this uses only `comparable_runs`: past runs that lasted
    longer than the current run has so far. If there are none, both estimates are null.
    """
    keys = ["job_id", "start_execution_date"]
    duration = col("duration_seconds")
    exceeds_elapsed = duration > seconds_between("start_execution_date", as_of)
    comparable_runs = lookup(
        runs, running_jobs.select(*keys), ["job_id"], condition=exceeds_elapsed
    )
    comparable_runs = materialize(comparable_runs.select(*keys, "duration_seconds"))

    meets_deadline = duration <= seconds_between("start_execution_date", deadline)
    probabilities = comparable_runs.groupBy(*keys).agg(
        avg(meets_deadline.cast("int")).alias("chance_in_time")
    )
    medians = exact_percentiles(comparable_runs, keys, "duration_seconds", median=50)
    return running_jobs.join(medians.join(probabilities, keys), keys, "left").select(
        "job_id",
        coalesce_zero("n").alias("comparable_runs"),
        "chance_in_time",
        round_to_minute(add_seconds("start_execution_date", "median")).alias(
            "median_completion"
        ),
    )
