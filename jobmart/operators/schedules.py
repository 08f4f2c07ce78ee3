"""Expand job schedules into due times and measure schedule adherence."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    lit,
    map_from_arrays,
    month,
    sequence,
    try_element_at,
    try_mod,
    when,
    year,
)

from jobmart.codes import (
    DAILY,
    EVERY_HOURS,
    EVERY_MINUTES,
    EVERY_SECONDS,
    MONTHLY,
    ONCE,
    WEEKLY,
)
from jobmart.functions.numbers import int_div
from jobmart.functions.packed import (
    has_weekday,
    is_valid_date,
    is_valid_time,
    unpack_seconds,
    unpack_timestamp,
)
from jobmart.functions.times import HOUR, MINUTE, add_seconds, day_of, seconds_between
from jobmart.operators import ordered
from jobmart.operators.log import filter_outcomes
from jobmart.operators.skew import lookup

_SUBDAY_SECONDS = {EVERY_SECONDS: 1, EVERY_MINUTES: MINUTE, EVERY_HOURS: HOUR}


def within_schedule(
    df: DataFrame,
    job_schedules: DataFrame,
    date_column: str = "run_date",
    time_column: str = "run_time",
) -> DataFrame:
    """Keep rows whose packed date and time fall in an enabled every-week schedule of their job."""
    weekly_filter = (
        f"enabled = 1 AND freq_type = {WEEKLY} AND freq_recurrence_factor = 1"
    )
    range_columns = (
        "active_start_date",
        "active_end_date",
        "active_start_time",
        "active_end_time",
    )
    weekly_schedules = (
        job_schedules.where(weekly_filter)
        .select("job_id", "freq_interval", *range_columns)
        .distinct()
    )
    in_active_range = expr(
        f"`{date_column}` BETWEEN active_start_date AND active_end_date "
        f"AND `{time_column}` BETWEEN active_start_time AND active_end_time"
    )
    matches_schedule = in_active_range & has_weekday(
        "freq_interval", day_of(unpack_timestamp(date_column))
    )
    return lookup(df, weekly_schedules, ["job_id"], "left_semi", matches_schedule)


def due_days(
    job_schedules: DataFrame, jobs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per valid, enabled schedule of an enabled job and `day` on which it fires.

    The date range is inclusive. A schedule fires `from_second` seconds after midnight and, if
    `every_seconds` is not null, repeats at that interval through `to_second`.
    """
    is_valid_and_enabled = (
        is_valid_date("active_start_date")
        & is_valid_date("active_end_date")
        & is_valid_time("active_start_time")
        & is_valid_time("active_end_time")
        & expr("enabled = 1 AND (every_seconds IS NULL OR every_seconds > 0)")
    )
    unit_seconds = try_element_at(
        map_from_arrays(
            lit(list(_SUBDAY_SECONDS)), lit(list(_SUBDAY_SECONDS.values()))
        ),
        col("freq_subday_type"),
    )
    return (
        job_schedules.withColumn(
            "every_seconds", col("freq_subday_interval").cast("bigint") * unit_seconds
        )
        .where(is_valid_and_enabled)
        .join(jobs.where("enabled = 1"), "job_id", "left_semi")
        .withColumns(
            {
                "first_day": day_of(unpack_timestamp("active_start_date")),
                "last_day": day_of(unpack_timestamp("active_end_date")),
                "from_second": unpack_seconds("active_start_time").cast("bigint"),
                "to_second": unpack_seconds("active_end_time").cast("bigint"),
            }
        )
        .withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .where(expr("day BETWEEN first_day AND last_day") & _recurs_on_day())
        .select(
            "schedule_id", "job_id", "day", "from_second", "to_second", "every_seconds"
        )
    )


def firing_seconds() -> Column:
    """Return an array of the seconds after midnight at which a `due_days` row fires."""
    return expr(
        "if(every_seconds IS NULL, array(from_second), "
        "sequence(from_second, greatest(from_second, to_second), every_seconds))"
    )


def schedule_due_times(
    job_schedules: DataFrame, jobs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each job's due times in the date range, with the lowest `schedule_id` due at each."""
    # A day can explode into 86,400 rows. Repartition by job and day first to avoid shuffling them.
    num_partitions = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_schedule_id = F.min("schedule_id").alias("schedule_id")
    due_time = add_seconds(col("day").cast("timestamp_ntz"), "second").alias("due_time")
    return (
        due_days(job_schedules, jobs, start_date, end_date)
        .groupBy("job_id", "day", "from_second", "to_second", "every_seconds")
        .agg(min_schedule_id)
        .repartition(num_partitions, "job_id", "day")
        .withColumn("second", explode(firing_seconds()))
        .groupBy("job_id", "day", "second")
        .agg(min_schedule_id)
        .select("job_id", due_time, "schedule_id")
    )


def next_due_today(
    job_schedules: DataFrame, jobs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each job's first due time strictly after `as_of` that day, or null if none remains."""
    current_second = as_of.hour * HOUR + as_of.minute * MINUTE + as_of.second
    next_repeat = f"from_second + (({current_second} - from_second) div every_seconds + 1) * every_seconds"
    next_due_second = expr(
        f"CASE WHEN from_second > {current_second} THEN from_second "
        f"WHEN {next_repeat} <= to_second THEN {next_repeat} END"
    )
    due_time = add_seconds(col("day").cast("timestamp_ntz"), next_due_second)
    due_today = due_days(job_schedules, jobs, as_of.date(), as_of.date())
    return due_today.groupBy("job_id").agg(F.min(due_time).alias("next_due_today"))


def schedule_adherence(
    due_times: DataFrame, log: DataFrame, grace_seconds: int = 59
) -> DataFrame:
    """Classify each due time as 'started' (within the grace period), 'busy' or 'missed'.

    Due times, run starts and run ends are scanned as one timeline in reverse order. At each due
    time, this gives both the next start and the earliest start of any run that ends after it.
    """
    start_kind, due_kind, end_kind = (
        2,
        1,
        0,
    )  # Tie-break order for events in the same second.
    run_events = filter_outcomes(log).selectExpr(
        "job_id",
        f"stack(2, start_time, {start_kind}, end_time, {end_kind}) AS (time, kind)",
        "start_time",
    )
    events = run_events.groupBy("job_id", "time", "kind").agg(
        F.min("start_time").alias("began")
    )
    timeline = ordered.with_cumulative_aggregates(
        events.union(due_times.select("job_id", "due_time", lit(due_kind), lit(None))),
        ["job_id"],
        ["time", "kind"],
        descending=True,
        next_start=ordered.cumulative_min(
            when(col("kind") == start_kind, col("began"))
        ),
        open_since=ordered.cumulative_min(when(col("kind") == end_kind, col("began"))),
    )
    delay = seconds_between("time", "next_start")
    started_on_time = delay <= grace_seconds
    verdict = when(started_on_time, "started").when(expr("open_since < time"), "busy")
    return timeline.where(col("kind") == due_kind).select(
        "job_id",
        col("time").alias("due_time"),
        verdict.otherwise("missed").alias("verdict"),
        when(started_on_time, delay.cast("int")).alias("delay_seconds"),
    )


def _recurs_on_day() -> Column:
    day = col("day")
    first_day = col("first_day")
    freq_type = col("freq_type")
    days = datediff(day, first_day)
    weeks = int_div(days + dayofweek(first_day) - 1, 7)
    months = (year(day) - year(first_day)) * 12 + month(day) - month(first_day)
    on_weekday = (col("freq_interval") >= 1) & has_weekday("freq_interval", day)
    on_month_day = dayofmonth(day) == col("freq_interval")
    return (
        when(freq_type == ONCE, days == 0)
        .when(freq_type == DAILY, _is_multiple(days, "freq_interval"))
        .when(
            freq_type == WEEKLY,
            on_weekday & _is_multiple(weeks, "freq_recurrence_factor"),
        )
        .when(
            freq_type == MONTHLY,
            on_month_day & _is_multiple(months, "freq_recurrence_factor"),
        )
    )


def _is_multiple(count: Column, divisor_column: str) -> Column:
    return (col(divisor_column) >= 1) & (try_mod(count, divisor_column) == 0)
