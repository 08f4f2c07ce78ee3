"""Step coverage of job runs, and audits of what the history stages drop or double-count.

There are two completeness rules for a run. The mart's rule compares the number of distinct steps
with the job's step count; the strict rule compares the number of executions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    sort_array,
)

from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import day_of
from jobmart.operators.history import RUN_KEYS, completed_step_counts, step_baselines
from jobmart.operators.log import successful_steps
from jobmart.operators.skew import lookup

_EXECUTION_KEY = ["job_id", "step_id", "start_time"]


def run_step_totals(step_runs: DataFrame) -> DataFrame:
    """Compute, per run, the count and total seconds of its job's `step_runs` that start during it.

    An execution shared by n runs has n rows, all of which fall within each of those runs, so
    weighting by n gives the totals without a second range join. Those rows share a `bucket`, so
    they are counted without a shuffle; input with no `bucket` is first repartitioned by day.
    """
    if "bucket" not in step_runs.columns:
        bucketed = step_runs.withColumn("bucket", day_of("start_time"))
        step_runs = bucketed.repartition("job_id", "bucket")
    runs_per_execution = count("*").over(
        Window.partitionBy("job_id", "bucket", "start_time", "step_id")
    )
    weight = col("runs")
    totals = completed_step_counts(
        step_runs.withColumn("runs", runs_per_execution),
        executed_steps=weight,
        duration_seconds=weight * col("duration_seconds"),
    )
    return totals.drop("week").withColumnRenamed(
        "step_execution_count", "distinct_steps"
    )


def run_step_coverage(run_step_totals: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Join each run's totals to its job's `name` and defined `job_step_count`."""
    jobs = job_dim.selectExpr(
        "job_id", "name", "CAST(step_count AS INT) AS job_step_count"
    )
    return lookup(run_step_totals, jobs, ["job_id"])


def complete_runs_strict(coverage: DataFrame) -> DataFrame:
    """Return the runs whose execution count equals their job's step count."""
    return coverage.where("executed_steps = job_step_count").select(*RUN_KEYS)


def step_baselines_strict(step_runs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute step averages over the strictly complete runs, ordered by job and step."""
    return step_baselines(step_runs, complete_runs_strict(coverage)).orderBy(
        "job_id", "step_id"
    )


def completeness_rule_diff(coverage: DataFrame) -> DataFrame:
    """Return the runs that satisfy either completeness rule, with a flag for each rule."""
    return coverage.selectExpr(
        *RUN_KEYS,
        "job_step_count",
        "distinct_steps",
        "executed_steps",
        "distinct_steps = job_step_count AS is_complete",
        "executed_steps = job_step_count AS is_strict",
    ).where("is_complete OR is_strict")


def step_attribution_audit(log: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Count each job's step executions attributed to zero, one and multiple runs."""
    logged_totals = (
        successful_steps(log)
        .groupBy("job_id")
        .agg(
            count("*").alias("executions"),
            F.sum("duration_seconds").alias("all_seconds"),
        )
    )
    attributed_totals = (
        step_runs.groupBy(*_EXECUTION_KEY, "duration_seconds")
        .agg(count("*").alias("runs"))
        .groupBy("job_id")
        .agg(
            expr("count_if(runs = 1) AS in_one_run"),
            expr("count_if(runs > 1) AS in_several_runs"),
            F.sum("duration_seconds").alias("kept_seconds"),
        )
    )
    return (
        logged_totals.join(attributed_totals, "job_id", "left")
        .fillna(0)
        .selectExpr(
            "job_id",
            "executions",
            "executions - in_one_run - in_several_runs AS in_no_run",
            "in_one_run",
            "in_several_runs",
            "all_seconds - kept_seconds AS dropped_seconds",
        )
    )


def incomplete_run_gaps(
    job_runs: DataFrame, step_runs: DataFrame, job_steps: DataFrame
) -> DataFrame:
    """List the missing and no longer defined steps of each successful but incomplete run."""
    executed_steps = step_runs.groupBy(*RUN_KEYS).agg(
        collect_set("step_id").alias("executed")
    )
    defined_steps = job_steps.groupBy("job_id").agg(
        collect_set("step_id").alias("defined")
    )
    incomplete_runs = (
        job_runs.join(executed_steps, RUN_KEYS, "left")
        .withColumn("step_execution_count", coalesce_zero(array_size("executed")))
        .where("step_execution_count != step_count")
        .withColumn("executed", coalesce("executed", array()))
    )
    return lookup(incomplete_runs, defined_steps, ["job_id"]).select(
        *RUN_KEYS,
        col("step_count").cast("int"),
        "step_execution_count",
        _format_array_difference("defined", "executed").alias("missing_steps"),
        _format_array_difference("executed", "defined").alias("extra_steps"),
    )


def _format_array_difference(left_col: str, right_col: str) -> Column:
    return array_join(
        sort_array(array_except(left_col, right_col)).cast("array<string>"), ","
    )
