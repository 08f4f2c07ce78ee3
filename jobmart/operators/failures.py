"""Failure metrics: counts, rates, error signatures and time lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    lag,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from jobmart.codes import CANCELLED, FAILED, RETRIED, SUCCEEDED
from jobmart.functions.text import error_signature
from jobmart.functions.times import (
    HOUR,
    MINUTE,
    day_of,
    from_seconds,
    period_number,
    seconds_between,
)
from jobmart.operators.log import deduplicate_log, filter_outcomes, filter_steps
from jobmart.operators.skew import lookup

RATE_PERIOD, RATE_STEP = HOUR, 15 * MINUTE


def step_failure_costs(log: DataFrame) -> DataFrame:
    """Return counts, time lost and the most common error for steps with unsuccessful attempts."""
    step_keys = ["job_id", "step_id"]
    attempts = filter_steps(log, FAILED, SUCCEEDED, RETRIED, CANCELLED)
    by_error = (
        deduplicate_log(
            attempts, *step_keys, "run_status", "duration_seconds", "sql_message_id"
        )
        .groupBy(*step_keys, "sql_message_id")
        .agg(
            count("*").alias("attempts"),
            *_status_count_exprs(failures=FAILED, retries=RETRIED, cancels=CANCELLED),
            expr(
                f"sum(if(run_status = {SUCCEEDED}, 0, duration_seconds)) AS lost_seconds"
            ),
        )
    )
    error_count = expr("failures + retries")
    top_message_id = F.min(
        when(error_count > 0, struct(-error_count, "sql_message_id"))
    )["sql_message_id"]
    return (
        by_error.groupBy(*step_keys)
        .agg(
            *_sum_exprs("attempts", "failures", "retries", "cancels", "lost_seconds"),
            top_message_id.alias("usual_message_id"),
        )
        .where("failures + retries + cancels > 0")
    )


def retry_payoff(log: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Return the attempt count and success rate for each step and retry number.

    Compare with the current `retries_allowed` to find steps where retries only delay a failure.
    """
    step_keys = ["job_id", "step_id"]
    retries = filter_steps(log, FAILED, SUCCEEDED, RETRIED).where(
        "retries_attempted > 0"
    )
    per_retry = (
        deduplicate_log(
            retries, *step_keys, "retries_attempted", "run_status", "duration_seconds"
        )
        .groupBy(*step_keys, col("retries_attempted").alias("retry"))
        .agg(
            count("*").alias("attempts"),
            *_status_count_exprs(rescues=SUCCEEDED),
            F.sum("duration_seconds").alias("spent_seconds"),
        )
        .withColumn("rescue_rate", expr("rescues / attempts"))
    )
    retry_limits = job_steps.selectExpr(*step_keys, "retry_attempts AS retries_allowed")
    return per_retry.join(retry_limits, step_keys, "left")


def get_errors_with_signatures(job_history: DataFrame) -> DataFrame:
    """Return deduplicated failed or retried step rows that have a message, with its `signature`."""
    errors = filter_steps(job_history, FAILED, RETRIED).dropna(subset="message")
    return deduplicate_log(
        errors, "job_id", error_signature("message").alias("signature")
    )


def error_signatures(job_history: DataFrame) -> DataFrame:
    """Aggregate errors by signature, ignoring numbers in the message. Includes undecodable rows."""
    return (
        get_errors_with_signatures(job_history)
        .groupBy("signature")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("job_id").alias("job_count"),
            F.min("instance_id").alias("first_instance_id"),
        )
    )


def reliability_rollup(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate run counts and run time by job category and month, with subtotals marked '*'."""
    count_cols = ("runs", "succeeded", "failed", "cancelled")
    month = substring(day_of("start_time").cast("string"), 1, 7).alias("run_month")
    per_job = (
        deduplicate_log(
            filter_outcomes(log), "job_id", month, "run_status", "duration_seconds"
        )
        .groupBy("job_id", "run_month")
        .agg(
            count("*").alias("runs"),
            *_status_count_exprs(
                succeeded=SUCCEEDED, failed=FAILED, cancelled=CANCELLED
            ),
            F.sum("duration_seconds").alias("run_seconds"),
        )
    )
    grain = lit(["category_month", "category", "month", "total"])[grouping_id()]
    return (
        per_job.join(jobs, "job_id")
        .cube("category_name", "run_month")
        .agg(
            grain.alias("grain"),
            *_sum_exprs(*count_cols, "run_seconds"),
            count_distinct("job_id").alias("job_count"),
        )
        .fillna("*", ["category_name", "run_month"])
        .select(
            "grain",
            "category_name",
            "run_month",
            *count_cols,
            "job_count",
            "run_seconds",
        )
        .withColumn("success_rate", expr("succeeded / runs"))
    )


def rate_window_starts(quarter_hour: Column) -> Column:
    """Return an array of the sliding window starts covering a `period_number` of `RATE_STEP`."""
    offsets = range(RATE_PERIOD // RATE_STEP)
    return array(
        *(from_seconds((quarter_hour - offset) * RATE_STEP) for offset in offsets)
    )


def failure_rates(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each category's run failure rate over one-hour windows sliding every 15 minutes."""
    quarter_hour = period_number("end_time", RATE_STEP).alias("quarter")
    runs = deduplicate_log(filter_outcomes(log), "job_id", "run_status", quarter_hour)
    return (
        lookup(runs, jobs, ["job_id"])
        .groupBy("quarter", "category_name")
        .agg(count("*").alias("runs"), *_status_count_exprs(failures=FAILED))
        .withColumn("period_start", explode(rate_window_starts(col("quarter"))))
        .groupBy("period_start", "category_name")
        .agg(*_sum_exprs("runs", "failures"))
        .withColumn("failure_rate", expr("failures / runs"))
    )


def failure_bursts(log: DataFrame, gap_seconds: int, min_failures: int) -> DataFrame:
    """Sessionize each job's failed and retried steps that end at most `gap_seconds` apart.

    Rows in the same `gap_seconds` period always share a burst, so they are pre-aggregated. The
    per-job window then processes one row per period, regardless of the number of failures.
    """
    periods = (
        deduplicate_log(
            filter_steps(log, FAILED, RETRIED), "job_id", "step_id", "end_time"
        )
        .groupBy("job_id", period_number("end_time", gap_seconds).alias("period"))
        .agg(
            F.min("end_time").alias("first_failure"),
            F.max("end_time").alias("last_failure"),
            count("*").alias("failures"),
            collect_set("step_id").alias("step_ids"),
        )
    )
    job_window = Window.partitionBy("job_id").orderBy("period")
    seconds_since_previous = seconds_between(
        lag("last_failure").over(job_window), "first_failure"
    )
    return (
        periods.withColumn("after_pause", seconds_since_previous > gap_seconds)
        .withColumn("burst", count_if("after_pause").over(job_window))
        .select("*", posexplode("step_ids").alias("index", "step_id"))
        .groupBy("job_id", "burst")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            expr("sum(failures) FILTER (WHERE index = 0) AS failures"),
            count_distinct("step_id").cast("int").alias("steps_hit"),
        )
        .where(col("failures") >= min_failures)
        .drop("burst")
    )


def _status_count_exprs(**statuses: int) -> list[Column]:
    return [
        expr(f"count_if(run_status = {code}) AS {name}")
        for name, code in statuses.items()
    ]


def _sum_exprs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
