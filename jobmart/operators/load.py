"""Concurrency and load metrics.

Uses a sweep line instead of joining overlapping spans. Each span emits +1 at its start and -1 at
its end; these deltas are summed per second, and their running total is the number of active spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, inline, lit, struct

from jobmart.codes import IN_PROGRESS
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import (
    HOUR,
    WEEK,
    add_seconds,
    from_seconds,
    timestamp_lit,
    period_start,
    to_seconds,
)
from jobmart.operators import ordered
from jobmart.operators.log import (
    deduplicate_log,
    filter_outcomes,
    filter_steps,
    deduplicate_repeated_ids,
)
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize


def hourly_occupancy(spans: DataFrame) -> DataFrame:
    """Return the span count, busy seconds and peak concurrency for each hour with an active span.

    Each input row represents `spans` identical spans, active over [`start_time`, `end_time`).
    """
    hour_window = Window.partitionBy("hour").orderBy("second")
    # First compute each hour's metrics relative to the concurrency at the start of that hour.
    hourly_deltas = (
        _compute_concurrency_deltas(spans.where("end_time > start_time"), [])
        .selectExpr("*", f"second div {HOUR} AS hour", f"second % {HOUR} AS offset")
        .withColumn("level", F.sum("change").over(hour_window))
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            expr(f"sum(change * ({HOUR} - offset)) AS seconds"),
            expr("max(struct(level, -offset AS earliness)) AS peak"),
            expr("min(offset) = 0 AS changes_at_once"),
        )
    )
    with_opening_counts = ordered.with_cumulative_aggregates(
        hourly_deltas,
        [],
        ["hour"],
        opening=ordered.total("change", inclusive=False),
        previous=ordered.cumulative_max("hour", inclusive=False),
    )
    # Backfill hours without deltas using the opening concurrency of the next hour that has any.
    hours = with_opening_counts.selectExpr(
        "*", "explode(sequence(if(opening > 0, previous + 1, hour), hour)) AS shown"
    ).withColumn(
        "own_peak", expr("shown = hour AND (changes_at_once OR peak.level > 0)")
    )
    return hours.select(
        from_seconds(col("shown") * HOUR).alias("hour_start"),
        expr("opening + if(shown = hour, starts, 0) AS active_runs"),
        expr(f"opening * {HOUR} + if(shown = hour, seconds, 0) AS busy_seconds"),
        expr("opening + if(own_peak, peak.level, 0) AS peak_runs"),
        from_seconds(expr(f"shown * {HOUR} - if(own_peak, peak.earliness, 0)")).alias(
            "peak_at"
        ),
    ).where("busy_seconds > 0")


def concurrency_by_hour(log: DataFrame) -> DataFrame:
    """Return hourly concurrency for runs of any status."""
    runs = deduplicate_log(filter_outcomes(log), "start_time", "end_time")
    return hourly_occupancy(runs.withColumn("spans", lit(1)))


def database_contention(log: DataFrame, job_steps: DataFrame) -> DataFrame:
    """For each step attempt, count other jobs' attempts active on its database when it started.

    Attempts are exploded by hour, so each (database, hour) partition is summed independently.
    """
    step_keys = ["job_id", "step_id"]
    databases = job_steps.select(*step_keys, "database_name").dropna()
    attempts = filter_steps(log).where(f"run_status != {IN_PROGRESS}")
    attempts = attempts.select(
        "instance_id", *step_keys, "start_time", "duration_seconds"
    )
    attempts = deduplicate_repeated_ids(attempts).withColumn(
        "begins", to_seconds("start_time")
    )

    partition_keys = ["database_name", "hour"]
    end_expr = "begins + duration_seconds"
    deltas = (
        lookup(attempts, databases, step_keys)
        .selectExpr(
            "*",
            f"explode(sequence(begins div {HOUR}, ({end_expr}) div {HOUR})) AS hour",
        )
        .repartition(*partition_keys)
        .selectExpr("*", f"stack(2, begins, 1, {end_expr}, -1) AS (second, change)")
    )
    # Subtract the job's own active attempts from the database total to count only other jobs.
    database_active, job_active = (
        F.sum("change").over(Window.partitionBy(keys).orderBy("second"))
        for keys in (partition_keys, [*partition_keys, "job_id"])
    )
    return (
        deltas.withColumn("others_active", database_active - job_active)
        .where(f"change = 1 AND hour = second div {HOUR}")
        .select(
            "instance_id",
            *step_keys,
            "database_name",
            "duration_seconds",
            "others_active",
        )
    )


def maintenance_windows(
    log: DataFrame, job_steps: DataFrame, since: datetime | None = None, hours: int = 4
) -> DataFrame:
    """Find the weekly window of length `hours` with the lowest step load for each database in use.

    The window starts on `weekday` (Monday is 0) at `start_hour`. `busy_seconds` is the total step
    time within it, over the whole log or `since` a given time. Ties are broken by the lowest load
    in the surrounding hours, then by the earliest start.
    """
    step_keys = ["job_id", "step_id"]
    week_hours = WEEK // HOUR
    attempts = filter_steps(log).where(
        f"run_status != {IN_PROGRESS} AND duration_seconds > 0"
    )
    if since:
        attempts = attempts.withColumn(
            "start_time", greatest("start_time", timestamp_lit(since))
        )
        attempts = attempts.where("end_time > start_time")
    attempts = deduplicate_log(attempts, *step_keys, "start_time", "end_time")
    overlap_seconds = (
        f"least(ends, (hour + 1) * {HOUR}) - greatest(begins, hour * {HOUR})"
    )
    weekly = (
        lookup(attempts, job_steps.dropna(subset="database_name"), step_keys)
        .withColumns(
            {"begins": to_seconds("start_time"), "ends": to_seconds("end_time")}
        )
        .selectExpr(
            "*", f"explode(sequence(begins div {HOUR}, (ends - 1) div {HOUR})) AS hour"
        )
        .groupBy("database_name", expr(f"hour % {week_hours} AS hour"))
        .agg(expr(f"sum({overlap_seconds}) AS seconds"))
        .groupBy("database_name")
        .agg(expr("map_from_entries(collect_list(struct(hour, seconds))) AS by_hour"))
    )

    def build_load_expr(offsets: range) -> str:
        return " + ".join(
            f"nvl(by_hour[pmod(opens + {n}, {week_hours})], 0)" for n in offsets
        )

    window_load = build_load_expr(range(hours))
    padded_load = build_load_expr(range(-hours, 2 * hours))
    window = f"struct({window_load} AS busy, {padded_load} AS around, opens AS opens)"
    candidates = f"transform(sequence(0, {week_hours - 1}), opens -> {window})"
    return weekly.selectExpr(
        "database_name", f"array_min({candidates}) AS best"
    ).selectExpr(
        "database_name",
        "CAST(best.opens div 24 AS INT) AS weekday",
        "best.opens % 24 AS start_hour",
        "best.busy AS busy_seconds",
    )


def planned_load(
    due_times: DataFrame, job_baselines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast hourly starts and busy seconds from due times over an inclusive date range."""
    avg_durations = job_baselines.select("job_id", "average_duration_seconds")
    planned = materialize(
        lookup(due_times, avg_durations, ["job_id"], "left")
        .groupBy(col("due_time").alias("start_time"), "average_duration_seconds")
        .agg(count("*").alias("spans"))
    ).withColumn("end_time", add_seconds("start_time", "average_duration_seconds"))
    hour_start = period_start("start_time", HOUR).alias("hour_start")
    starts = planned.groupBy(hour_start).agg(
        F.sum("spans").alias("planned_starts"),
        expr("sum(spans) FILTER (WHERE end_time IS NULL) AS starts_without_baseline"),
    )
    measures = ("planned_starts", "starts_without_baseline", "busy_seconds")
    return (
        clock_hours(
            due_times.sparkSession, start_date, 24 * ((end_date - start_date).days + 1)
        )
        .join(starts, "hour_start", "left")
        .join(hourly_occupancy(planned), "hour_start", "left")
        .select("hour_start", *(coalesce_zero(name).alias(name) for name in measures))
    )


def clock_hours(spark: SparkSession, start_date: date, num_hours: int) -> DataFrame:
    """Generate `num_hours` consecutive `hour_start` timestamps from `start_date`."""
    hour_start = add_seconds(timestamp_lit(start_date), col("id") * HOUR)
    return spark.range(num_hours).select(hour_start.alias("hour_start"))


def _compute_concurrency_deltas(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `starts` and the net `change` in active spans per key and `second`.

    `starts` is that second's contribution to the number of spans overlapping its hour: spans that
    start in it, minus those that end exactly on the hour and so don't overlap that hour.
    """
    endpoints = array(
        struct(to_seconds("start_time").alias("second"), col("spans").alias("change")),
        struct(to_seconds("end_time").alias("second"), (-col("spans")).alias("change")),
    )
    return (
        spans.select(*keys, inline(endpoints))
        .groupBy(*keys, "second")
        .agg(
            F.sum("change").alias("change"),
            expr(f"sum(if(change > 0 OR second % {HOUR} = 0, change, 0)) AS starts"),
        )
    )
