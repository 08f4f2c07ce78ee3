"""The six stages that transform the flat log into runs, step executions and duration baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit, shiftright

from jobmart.codes import SUCCEEDED
from jobmart.functions.numbers import bit_mask, int_mean
from jobmart.functions.times import add_seconds, week_start
from jobmart.operators import ordered
from jobmart.operators.intervals import join_points_to_spans
from jobmart.operators.log import EXECUTION_COLUMNS, filter_steps, successful_outcomes
from jobmart.operators.skew import lookup

RUN_KEYS = ["job_id", "job_instance"]
RUN_ORDER = ["start_time", "duration_seconds", "retries_attempted", "job_instance"]


def job_dim(jobs: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Return every job that has steps, with its name and current `step_count`."""
    counts = job_steps.groupBy("job_id").agg(
        count("*").cast("smallint").alias("step_count")
    )
    return jobs.select("job_id", "name").join(counts, "job_id")


def known_runs(log: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Return successful runs of jobs in `job_dim`, with the outcome row's ID as `job_instance`."""
    runs = successful_outcomes(log, in_place=True)
    runs = lookup(runs, job_dim.select("job_id", "step_count"), ["job_id"])
    return runs.withColumnRenamed("instance_id", "job_instance")


def job_runs(log: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Return each job's successful runs, numbered chronologically from 1 as `job_instance`.

    The numbers are not stable IDs: they shift when old log rows are purged or late rows arrive.
    """
    # Sorting and dropping `end_time` greatly reduces storage and shuffle size.
    runs = (
        known_runs(log, job_dim)
        .drop("end_time")
        .sortWithinPartitions("job_id", "start_time")
    )
    numbered = ordered.with_cumulative_aggregates(
        runs, ["job_id"], RUN_ORDER, number=ordered.total(1)
    )
    numbered = numbered.withColumn(
        "end_time", add_seconds("start_time", "duration_seconds")
    )
    return numbered.selectExpr(
        "job_id", "number AS job_instance", *EXECUTION_COLUMNS, "step_count"
    )


def step_runs(log: DataFrame, job_runs: DataFrame, bucketed: bool = False) -> DataFrame:
    """Assign each step execution to every run of its job during which it started.

    The log has no run ID, so steps are matched by time. Run bounds are inclusive: a step that
    starts on the boundary of two runs belongs to both. `week` is derived from the run's start.
    `bucketed` keeps the time `bucket` column; the join output is partitioned by job and bucket.
    """
    spans = job_runs.selectExpr(
        *RUN_KEYS, "start_time AS run_start", "end_time AS run_end"
    )
    joined = join_steps_to_runs(log, spans)
    steps = joined.select(
        *RUN_KEYS,
        "step_id",
        *EXECUTION_COLUMNS,
        week_start("run_start").alias("week"),
        "bucket",
    )
    return steps if bucketed else steps.drop("bucket")


def join_steps_to_runs(
    log: DataFrame, runs: DataFrame, distinct_runs: bool = False
) -> DataFrame:
    """Join `successful_steps` to runs where the step starts between `run_start` and `run_end`.

    Executions are deduplicated within the join, keeping the lowest ID, to avoid an extra shuffle.
    With `distinct_runs`, runs are deduplicated too.
    """
    steps = filter_steps(log, SUCCEEDED).select(
        "job_id",
        "step_id",
        "start_time",
        "instance_id",
        "duration_seconds",
        "retries_attempted",
    )
    time_cols = ("start_time", "run_start", "run_end")
    joined = join_points_to_spans(
        steps, runs, ["job_id"], *time_cols, ["step_id"], distinct_runs
    )
    return joined.drop("instance_id").withColumns(
        {
            "end_time": add_seconds("start_time", "duration_seconds"),
            "run_status": lit(SUCCEEDED),
        }
    )


def completed_step_counts(step_runs: DataFrame, **sums: Column) -> DataFrame:
    """Return the exact distinct step count (`step_execution_count`) and any extra sums per run.

    Steps are tracked in a bitmap of 64-bit words. Both aggregations share one shuffle by block.
    Input partitioned by job and `bucket` is pre-aggregated, so only partial results are shuffled.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    step_bitmap = bit_or("_steps").alias("_steps")
    bitmaps = step_runs.withColumns(
        {"_word": expr("step_id div 64"), "_steps": bit_mask("step_id"), **sums}
    )
    if "bucket" in step_runs.columns:
        bitmaps = bitmaps.groupBy(*RUN_KEYS, "bucket", "week", "_word").agg(
            step_bitmap, *sum_exprs
        )
    group_keys = [*RUN_KEYS, run_block().alias("_block"), "week"]
    bitmaps = (
        bitmaps.repartition("job_id", run_block())
        .groupBy(*group_keys, "_word")
        .agg(step_bitmap, *sum_exprs)
    )
    distinct_count = (
        F.sum(bit_count("_steps")).cast("int").alias("step_execution_count")
    )
    return bitmaps.groupBy(*group_keys).agg(distinct_count, *sum_exprs).drop("_block")


def complete_runs(step_runs: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Return runs whose distinct successful step count equals the job's current step count."""
    is_complete = expr("step_execution_count = step_count")
    counts = completed_step_counts(step_runs)
    return lookup(counts, job_dim, ["job_id"], "left_semi", is_complete).select(
        *RUN_KEYS, "week"
    )


def run_block(job_instance: str = "job_instance") -> Column:
    """Return a run's block index, where each block holds 64 consecutive run numbers.

    Partitioning by job and block keeps a job's rows contiguous, so its long ID compresses well,
    while still distributing a high-volume job across the cluster.
    """
    return shiftright(job_instance, 6)


def join_runs(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the run keys, shuffling by `run_block`. `how` must be an inner or left join type."""
    runs = runs.withColumnsRenamed({"job_id": "_job", "job_instance": "_run"})
    # Use BETWEEN because an equality would add the run number to the shuffle key.
    same_run = expr("job_id = _job AND job_instance BETWEEN _run AND _run")
    return df.join(runs, same_run & (run_block() == run_block("_run")), how).drop(
        "_job", "_run"
    )


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Semi-join `df` to `runs`, which are shuffled as one 64-bit bitmap per `run_block`."""
    run_mask = bit_mask("job_instance")
    blocks = runs.groupBy(col("job_id").alias("_job"), run_block().alias("_block"))
    bitmaps = blocks.agg(bit_or(run_mask).alias("_runs"))
    same_block = expr("job_id = _job") & (run_block() == col("_block"))
    return df.join(
        bitmaps, same_block & (run_mask.bitwiseAND(col("_runs")) != 0), "left_semi"
    )


def step_baselines(step_runs: DataFrame, complete_runs: DataFrame) -> DataFrame:
    """Return each step's execution count and mean duration in complete runs, including repeats."""
    return (
        filter_by_runs(step_runs, complete_runs)
        .groupBy("job_id", "step_id")
        .agg(
            count("*").cast("int").alias("count"),
            _integer_mean("duration_seconds").alias("avg_duration_seconds"),
        )
    )


def job_baselines(job_runs: DataFrame, complete_runs: DataFrame) -> DataFrame:
    """Return the count, mean duration and mean retries of each job's complete runs."""
    return (
        filter_by_runs(job_runs, complete_runs)
        .groupBy("job_id")
        .agg(
            count("*").cast("int").alias("execution_count"),
            _integer_mean("duration_seconds").alias("average_duration_seconds"),
            _integer_mean("retries_attempted").alias("average_retries_attempted"),
        )
    )


def assembled_runs(log: DataFrame, known_runs: DataFrame) -> DataFrame:
    """Return runs keyed by stable `instance_id`, with step counts and total step time so far."""
    runs = known_runs.withColumn("instance_id", col("job_instance"))
    totals = completed_step_counts(
        step_runs(log, runs), step_rows=lit(1), step_seconds=col("duration_seconds")
    )
    measures = ("step_rows", "step_execution_count", "step_seconds", "is_complete")
    return (
        join_runs(runs, totals, "left")
        .fillna(0)
        .withColumn("is_complete", expr("step_execution_count = step_count"))
        .select("instance_id", "job_id", "start_time", "end_time", *measures)
    )


def _integer_mean(name: str) -> Column:
    return int_mean(F.sum(name), count(name))
