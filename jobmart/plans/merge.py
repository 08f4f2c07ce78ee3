"""Incrementally update the history tables from deliveries of log rows.

Only the run weeks affected by a delivery are read from the log and recomputed. When a
late-arriving run shifts the numbers of later runs, those are rewritten but not recomputed. Run
numbers and baselines are derived from totals stored per job and week. A merge records the affected
jobs before modifying their rows, so if it is interrupted, the next merge fully recomputes them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from jobmart.codes import OUTCOME_STEP_ID
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.times import week_start
from jobmart.operators import baselines, history, ordered
from jobmart.operators.history import RUN_KEYS
from jobmart.operators.log import filter_outcomes
from jobmart.operators.skew import lookup
from jobmart.parallel import run_in_parallel
from jobmart.plans.ingest import land_log
from jobmart.plans.run_weeks import RUN_WEEK_KEYS, LogIndex
from jobmart.sources.extracts import Extracts
from jobmart.sources.layouts import JOB_BASELINES, Layout
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import materialize, tidy
from jobmart.sources.tables import Table, collect_distinct_weeks

# Per-step totals over the complete runs started in each week; step 0 holds the run-level totals.
# `numbered_runs` also includes incomplete runs.
WEEKLY_TOTALS = Layout(
    "weekly_totals",
    "job_id string, run_week date, step_id int, numbered_runs bigint, executions bigint, "
    "seconds bigint, retries bigint",
    weekly_by="run_week",
)
BASELINE_CHANGES = Layout(
    "baseline_changes", f"{JOB_BASELINES.schema}, last_changed int", key=("job_id",)
)
JOBS_IN_MERGE = Layout("jobs_in_merge", "job_id string")

_logger = logging.getLogger(__name__)


def merge_delivery(mart: Mart, delivery: Extracts, delivery_number: int) -> bool:
    """Merge the log rows of a numbered delivery; False if that number was merged before."""
    state = mart.record("deliveries")
    merged_numbers = state.read().get("merged", [])
    if delivery_number in merged_numbers:
        return False
    merge_log_rows(mart, delivery)

    changes = mart.table(BASELINE_CHANGES)
    tracked_baselines = mart.job_baselines.read().join(
        changes.read(), JOB_BASELINES.columns, "left"
    )
    changes.replace(tracked_baselines.fillna(delivery_number, "last_changed"))
    state.update(merged=[*merged_numbers, delivery_number])
    return True


def baseline_changes(mart: Mart) -> DataFrame:
    """Return the job baselines with `last_changed`, the last delivery that changed each one."""
    last_changed = mart.table(BASELINE_CHANGES).read().select("job_id", "last_changed")
    return mart.job_baselines.read().join(last_changed, "job_id", "left")


@tidy
def merge_log_rows(mart: Mart, delivery: Extracts) -> None:
    """Update the history tables to match a full rebuild over all rows delivered so far."""
    delivery.check("job_history", "jobs", "job_steps")
    mart.fill_by("merges")
    index = LogIndex(mart.history_log, mart.location)
    log_table = mart.history_log
    new_rows, job_dim = run_in_parallel(
        mart.spark,
        lambda: land_log(
            delivery.job_history, log_table, mart.quarantine, mart.history_archive
        ),
        lambda: materialize(history.job_dim(delivery.jobs, delivery.job_steps)),
    )
    index.add(new_rows)
    full_recompute_weeks = _get_all_run_weeks(mart, index).join(
        _find_jobs_to_recompute(mart, job_dim), "job_id", "left_semi"
    )
    _recompute(
        mart, index, job_dim, index.affected_by(new_rows).union(full_recompute_weeks)
    )


@tidy
def recompute_history(mart: Mart) -> None:
    """Recompute every job from the log table. Required after rows are removed from it."""
    index = LogIndex(mart.history_log, mart.location)
    index.add(mart.history_log.read())
    _recompute(mart, index, mart.job_dim.read(), _get_all_run_weeks(mart, index))


def replace_baselines(mart: Mart, jobs: DataFrame, mean_durations: DataFrame) -> None:
    """Replace the baselines of `jobs` only, deleting those with no rows in `mean_durations`."""
    mean_durations, _ = run_in_parallel(
        mart.spark, lambda: materialize(mean_durations), mart.hold_baselines
    )

    def replace_job_rows(table: Table, new_rows: DataFrame) -> None:
        unaffected = table.read().join(jobs, "job_id", "left_anti")
        table.replace(unaffected.unionByName(new_rows).hint("rebalance"))

    run_in_parallel(
        mart.spark,
        lambda: replace_job_rows(
            mart.step_baselines, baselines.select_step_baselines(mean_durations)
        ),
        lambda: replace_job_rows(
            mart.job_baselines, baselines.select_job_baselines(mean_durations)
        ),
    )
    mart.release_baselines()


def _get_all_run_weeks(mart: Mart, index: LogIndex) -> DataFrame:
    return index.run_weeks().union(
        mart.table(WEEKLY_TOTALS).read().select(RUN_WEEK_KEYS)
    )


def _find_jobs_to_recompute(mart: Mart, job_dim: DataFrame) -> DataFrame:
    """Return jobs that were added, removed, changed step count or were in an interrupted merge."""
    existing = mart.job_dim.read().selectExpr("job_id", "step_count AS stored_count")
    changed_jobs = job_dim.join(existing, "job_id", "full").where(
        "NOT (step_count <=> stored_count)"
    )
    if mart.record("merge").read().get("under_way"):
        return changed_jobs.select("job_id").union(mart.table(JOBS_IN_MERGE).read())
    return changed_jobs.select("job_id")


def _recompute(
    mart: Mart, index: LogIndex, job_dim: DataFrame, run_weeks: DataFrame
) -> None:
    run_weeks = materialize(run_weeks.distinct())
    if weeks := collect_distinct_weeks(run_weeks, "run_week"):
        jobs = mart.table(JOBS_IN_MERGE)
        log, _ = run_in_parallel(
            mart.spark,
            lambda: index.rows_of(run_weeks),
            lambda: jobs.replace(run_weeks.select("job_id").distinct()),
        )
        mart.record("merge").update(under_way=True)
        _merge_runs(mart, log, job_dim, run_weeks, weeks)
        totals = (
            mart.table(WEEKLY_TOTALS).read().join(jobs.read(), "job_id", "left_semi")
        )
        mean_durations = baselines.mean_durations(totals.where("executions > 0"))
        replace_baselines(mart, jobs.read(), mean_durations)
    mart.job_dim.replace(job_dim)
    mart.record("merge").update(under_way=False)


def _merge_runs(
    mart: Mart,
    log: DataFrame,
    job_dim: DataFrame,
    run_weeks: DataFrame,
    weeks: list[str],
) -> None:
    totals = mart.table(WEEKLY_TOTALS)
    runs = history.known_runs(log, job_dim)
    runs = materialize(runs.withColumn("run_week", week_start("start_time")))
    runs, offsets = run_in_parallel(
        mart.spark,
        lambda: ordered.with_cumulative_aggregates(
            runs, RUN_WEEK_KEYS, history.RUN_ORDER, place=ordered.total(1)
        ),
        lambda: materialize(
            _compute_run_number_offsets(filter_outcomes(totals.read()), runs, run_weeks)
        ),
    )
    runs = lookup(runs, offsets, RUN_WEEK_KEYS).withColumn(
        "job_instance", expr("earlier + place")
    )
    runs = materialize(runs.select(mart.job_runs.layout.columns))
    steps = materialize(history.step_runs(log, runs))
    shifts = offsets.where("shift != 0").selectExpr(
        "job_id", "run_week AS week", "shift"
    )
    complete_runs, weeks_to_rewrite = run_in_parallel(
        mart.spark,
        lambda: materialize(history.complete_runs(steps, job_dim)),
        lambda: sorted({*weeks, *collect_distinct_weeks(shifts)}),
    )
    _logger.info(
        "recomputing %d weeks of history, rewriting %d",
        len(weeks),
        len(weeks_to_rewrite),
    )

    def exclude_recomputed(existing: DataFrame) -> DataFrame:
        return lookup(
            existing, run_weeks.toDF("job_id", "week"), ["job_id", "week"], "left_anti"
        )

    def rewrite_partitions(table: Table, new_rows: DataFrame) -> None:
        def merge_rows(existing: DataFrame) -> DataFrame:
            retained = lookup(
                exclude_recomputed(existing), shifts, ["job_id", "week"], "left"
            )
            retained = retained.withColumn(
                "job_instance", col("job_instance") + coalesce_zero("shift")
            )
            return retained.unionByName(new_rows, allowMissingColumns=True)

        table.replace_weeks(weeks_to_rewrite, merge_rows)

    def merge_totals(existing: DataFrame) -> DataFrame:
        return (
            exclude_recomputed(existing)
            .drop("week")
            .unionByName(_compute_weekly_totals(runs, steps, complete_runs))
        )

    run_in_parallel(
        mart.spark,
        lambda: rewrite_partitions(mart.job_runs, runs),
        lambda: rewrite_partitions(mart.step_runs, steps),
        lambda: rewrite_partitions(mart.complete_runs, complete_runs),
        lambda: totals.replace_weeks(weeks, merge_totals),
    )


def _compute_run_number_offsets(
    totals: DataFrame, runs: DataFrame, run_weeks: DataFrame
) -> DataFrame:
    """Return the prior run count (`earlier`) and its change (`shift`) per affected job and week."""
    old_counts = totals.join(run_weeks, "job_id", "left_semi").select(
        *RUN_WEEK_KEYS, "numbered_runs"
    )
    new_counts = run_weeks.join(
        runs.groupBy(RUN_WEEK_KEYS).count(), RUN_WEEK_KEYS, "left"
    ).fillna(0)
    prior_weeks = Window.partitionBy("job_id").orderBy("run_week")
    prior_weeks = prior_weeks.rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce_zero(F.sum(coalesce("count", "numbered_runs")).over(prior_weeks))
    shift = offset - coalesce_zero(F.sum("numbered_runs").over(prior_weeks))
    weekly_counts = old_counts.join(new_counts, RUN_WEEK_KEYS, "full")
    return weekly_counts.select(
        *RUN_WEEK_KEYS, offset.alias("earlier"), shift.alias("shift")
    )


def _compute_weekly_totals(
    runs: DataFrame, steps: DataFrame, complete_runs: DataFrame
) -> DataFrame:
    complete_flags = complete_runs.select(*RUN_KEYS, lit(1).alias("counts"))
    outcome_rows = runs.join(complete_flags, RUN_KEYS, "left").withColumns(
        {"step_id": lit(OUTCOME_STEP_ID), "week": week_start("start_time")}
    )
    return (
        outcome_rows.unionByName(
            steps.join(complete_flags, RUN_KEYS), allowMissingColumns=True
        )
        .groupBy("job_id", col("week").alias("run_week"), "step_id")
        .agg(
            expr(f"count_if(step_id = {OUTCOME_STEP_ID}) AS numbered_runs"),
            count("counts").alias("executions"),
            expr("sum(counts * duration_seconds) AS seconds"),
            expr("sum(counts * retries_attempted) AS retries"),
        )
    )
