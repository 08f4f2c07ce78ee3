"""Streaming jobs that monitor failures in the log and correct their results for late data."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from jobmart.codes import FAILED, RETRIED
from jobmart.functions.times import MINUTE, add_seconds, period_number, week_start
from jobmart.operators import failures
from jobmart.operators.log import decode, filter_outcomes, filter_steps
from jobmart.operators.skew import lookup
from jobmart.sources.extracts import Extracts
from jobmart.sources.layouts import Layout
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import Table, week_partition_filter, collect_distinct_weeks
from jobmart.streaming.feeds import Feed

_END_EVENT_SCHEMA = "instance_id bigint, job_id string, step_id int, run_status int, end_time timestamp_ntz"

ENDED_RUNS = Layout(
    "ended_runs", _END_EVENT_SCHEMA, key=("instance_id",), weekly_by="end_time"
)
FAILED_STEPS = Layout(
    "failed_steps", _END_EVENT_SCHEMA, key=("instance_id",), weekly_by="end_time"
)
FAILURE_RATES = Layout(
    "failure_rates",
    "period_start timestamp_ntz, category_name string, runs bigint, failures bigint, "
    "failure_rate double",
    key=("period_start", "category_name"),
    weekly_by="period_start",
)
FAILURE_BURSTS = Layout(
    "failure_bursts",
    "job_id string, first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, "
    "steps_hit int",
    key=("job_id", "first_failure"),
    weekly_by="last_failure",
)


def stream_failure_rates(feed: Feed, location: str) -> StreamingQuery:
    """Maintain failure rates per category and one-hour sliding window.

    Only windows that receive new rows are recomputed.
    """
    runs_table, rates_table = (
        Table(feed.spark, location, layout) for layout in (ENDED_RUNS, FAILURE_RATES)
    )

    def update_rates(batch: Extracts) -> None:
        new_rows = filter_outcomes(decode(batch.job_history))
        runs_table.add_new(new_rows.select(ENDED_RUNS.columns).distinct())

        quarter_hours = new_rows.select(
            period_number("end_time", failures.RATE_STEP).alias("quarter")
        )
        window_start = explode(failures.rate_window_starts(col("quarter"))).alias(
            "period_start"
        )
        affected_windows = materialize(
            quarter_hours.distinct().select(window_start).distinct()
        )
        window_bounds = array(
            "period_start", add_seconds("period_start", failures.RATE_PERIOD)
        )
        weeks = collect_distinct_weeks(
            affected_windows.select(explode(window_bounds).alias("time")), "time"
        )
        rates = failures.failure_rates(
            runs_table.scan().where(week_partition_filter(weeks)), batch.jobs
        )
        rates_table.merge(rates.join(affected_windows, "period_start", "left_semi"))

    return feed.start("job_history", update_rates, location, "failure_rates")


def stream_failure_bursts(
    feed: Feed, location: str, gap_seconds: int = 30 * MINUTE, min_failures: int = 3
) -> StreamingQuery:
    """Sessionize each job's failures into one row per burst, replacing bursts that grow or merge."""
    steps_table, bursts_table = (
        Table(feed.spark, location, layout) for layout in (FAILED_STEPS, FAILURE_BURSTS)
    )
    # A new row may form a burst with failures up to this far away that were below `min_failures`.
    margin_seconds = gap_seconds * max(min_failures - 1, 1)

    def update_bursts(batch: Extracts) -> None:
        new_rows = filter_steps(decode(batch.job_history), FAILED, RETRIED)
        steps_table.add_new(new_rows.select(FAILED_STEPS.columns).distinct())

        search_ranges = new_rows.groupBy("job_id", week_start("end_time")).agg(
            add_seconds(F.min("end_time"), -margin_seconds).alias("since"),
            add_seconds(F.max("end_time"), margin_seconds).alias("until"),
        )
        search_ranges = materialize(search_ranges.select("job_id", "since", "until"))
        candidate_bursts = bursts_table.scan().where(
            col("week") >= search_ranges.agg(week_start(F.min("since"))).scalar()
        )
        overlaps = expr("first_failure <= until AND last_failure >= since")
        stale_bursts = materialize(
            lookup(candidate_bursts, search_ranges, ["job_id"], "left_semi", overlaps)
        )

        affected_ranges = search_ranges.union(
            stale_bursts.select("job_id", "first_failure", "last_failure")
        )
        weeks = sequence(
            week_start("since"), week_start("until"), expr("INTERVAL 7 DAYS")
        )
        affected_ranges = affected_ranges.withColumn("week", explode(weeks))
        failed_steps = steps_table.scan().where(
            week_partition_filter(collect_distinct_weeks(affected_ranges))
        )
        in_range = expr("end_time BETWEEN since AND until")
        failed_steps = lookup(
            failed_steps, affected_ranges, ["job_id", "week"], "left_semi", in_range
        )
        bursts_table.merge(
            failures.failure_bursts(failed_steps, gap_seconds, min_failures),
            stale_bursts,
        )

    return feed.start("job_history", update_bursts, location, "failure_bursts")
