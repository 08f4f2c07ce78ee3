"""Propose start times that balance the load on the scheduler and on each database.

The week is divided into slots. Each start adds load to resources: the scheduler, and the databases
used by the job and its downstream jobs. The objective is the sum of squared loads, normalised by
resource size. In each iteration, all schedules evaluate a few candidate start times in parallel
and move with a probability that increases with their gain. Randomising the moves stops many
schedules from moving to the same slot (Berenbrink et al., 2006), so the number of iterations does
not grow with the number of schedules. An iteration that still worsens the plan is rejected, and
later iterations move fewer schedules.
Iterations avoid broadcast joins, as each one would collect the whole plan on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from jobmart.functions.packed import pack_seconds
from jobmart.functions.times import DAY, HOUR, MINUTE, WEEK
from jobmart.operators import graphs
from jobmart.operators.launches import build_launch_delay_edges
from jobmart.operators.schedules import due_days, firing_seconds
from jobmart.operators.skew import lookup
from jobmart.plans.history import History
from jobmart.sources.scratch import materialize, tidy

SLOT = 15 * MINUTE
_WEEK_SLOTS = WEEK // SLOT
_SCHEDULER = "scheduler"
_RESOURCE_SLOT_KEY = ["resource", "slot"]
_CANDIDATES_PER_PASS = 6
_PATIENCE = 3
# A schedule only moves if that reduces its competing load by more than this fraction.
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class ShiftLimits:
    """Limits on shifting a start time, in seconds. A start also stays within its calendar day.

    A launch chain must end by the first `finish_by` (seconds after midnight) after its current
    start. A chain that already misses that deadline must not end any later.
    """

    max_shift: int = 3 * HOUR
    finish_by: int = 7 * HOUR


@tidy
def schedule_rebalance(
    history: History,
    week_from: date,
    limits: ShiftLimits = ShiftLimits(),
    least_gain: float = 0.01,
) -> DataFrame:
    """Return one row per once-a-day schedule that fires in the week and whose job has baselines.

    Each row has the current and proposed start as packed times, the chain's duration and its slack
    to the deadline. It also has plan-level metrics: peak concurrent runs per slot, and contention,
    the concurrent database load that the average step experiences.

    The search stops once three consecutive iterations together reduce the cost by a fraction
    smaller than `least_gain`.
    """
    extracts = history.extracts
    week_to = week_from + timedelta(6)
    schedule_days = materialize(
        due_days(extracts.job_schedules, extracts.jobs, week_from, week_to)
    )
    spans = _chain_spans(history, schedule_days.select("job_id").distinct())
    demand = _slot_demand(schedule_days, spans)
    plan = materialize(
        _movable_schedules(schedule_days, spans, limits).withColumn(
            "shift", lit(0).cast("bigint")
        )
    )

    load = _load(demand, plan)
    initial_metrics = best_metrics = _load_metrics(load)
    move_rate, costs = 1.0, [initial_metrics.cost]
    while initial_metrics.cost and is_improving(costs, least_gain):
        candidate_plan = _improve_plan(plan, demand, load, len(costs) - 1, move_rate)
        candidate_load = _load(demand, candidate_plan)
        candidate_metrics = _load_metrics(candidate_load)
        if (
            candidate_metrics.cost < best_metrics.cost
            and candidate_metrics.peak <= initial_metrics.peak
        ):
            plan = candidate_plan
            load = candidate_load
            best_metrics = candidate_metrics
        else:
            move_rate /= 2
        costs.append(best_metrics.cost)

    return plan.withColumn("new_second", expr(f"from_second + shift * {SLOT}")).select(
        "schedule_id",
        "job_id",
        pack_seconds("from_second").alias("active_start_time"),
        pack_seconds("new_second").alias("proposed_start_time"),
        expr("new_second - from_second AS shift_seconds"),
        "chain_seconds",
        expr("deadline - new_second - chain_seconds AS slack_seconds"),
        lit(initial_metrics.peak).alias("peak_runs_before"),
        lit(best_metrics.peak).alias("peak_runs_after"),
        lit(initial_metrics.contention).alias("contention_before"),
        lit(best_metrics.contention).alias("contention_after"),
    )


def is_improving(costs: list[float], least_gain: float) -> bool:
    """Return whether recent iterations reduced the cost enough to continue."""
    return len(costs) <= _PATIENCE or costs[-1] < costs[-1 - _PATIENCE] * (
        1 - least_gain
    )


def _chain_spans(history: History, scheduled_jobs: DataFrame) -> DataFrame:
    """Return the typical intervals, in seconds, when each scheduled job's chain uses a resource."""
    profiles = materialize(history.profiles)
    steps = profiles.select("job_id", inline("steps")).withColumn(
        "ends",
        F.sum("avg_duration_seconds").over(
            Window.partitionBy("job_id").orderBy("step_id")
        ),
    )
    step_definitions = history.extracts.job_steps.hint("merge")
    database_spans = steps.join(step_definitions, ["job_id", "step_id"]).selectExpr(
        "job_id", "'database ' || database_name", "ends - avg_duration_seconds", "ends"
    )
    job_spans = profiles.select(
        "job_id", lit(_SCHEDULER), lit(0), "average_duration_seconds"
    )
    job_spans = (
        job_spans.union(database_spans)
        .toDF("node", "resource", "begins", "ends")
        .dropna()
    )

    chains = graphs.shortest_paths(
        scheduled_jobs.selectExpr("job_id AS origin", "job_id AS node", "0 AS cost"),
        build_launch_delay_edges(history.launches, profiles, lit(0)),
    )
    spans = lookup(chains, job_spans.hint("merge"), ["node"]).selectExpr(
        "origin AS job_id",
        "origin = node AS is_own",
        "resource",
        "begins + cost AS begins",
        "ends + cost AS ends",
    )
    return materialize(spans)


def _slot_demand(schedule_days: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the mean number of active runs or steps per schedule, resource and weekly slot."""
    slot = expr(
        f"pmod(unix_date(day) * {DAY // SLOT} + second div {SLOT}, {_WEEK_SLOTS})"
    )
    starts = schedule_days.withColumn("second", explode(firing_seconds()))
    starts = starts.groupBy("schedule_id", "job_id", slot.alias("slot")).count()
    overlap_seconds = (
        f"least(ends, (offset + 1) * {SLOT}) - greatest(begins, offset * {SLOT})"
    )
    load_profiles = (
        spans.where("ends > begins")
        .selectExpr(
            "*",
            f"explode(sequence(begins div {SLOT}, (ends - 1) div {SLOT})) AS offset",
        )
        .groupBy("job_id", "resource", "offset")
        .agg(expr(f"sum({overlap_seconds}) / {SLOT} AS share"))
    )
    return materialize(
        lookup(starts, load_profiles.hint("merge"), ["job_id"])
        .groupBy("schedule_id", "resource", _shift_slot("offset").alias("slot"))
        .agg(expr("sum(count * share) AS demand"))
    )


def _movable_schedules(
    schedule_days: DataFrame, spans: DataFrame, limits: ShiftLimits
) -> DataFrame:
    """Return once-a-day schedules with their `earliest` and `latest` allowed shift, in slots."""
    chains = spans.groupBy("job_id").agg(
        F.max("ends").alias("chain_seconds"), bool_or("is_own").alias("known")
    )
    once_a_day = schedule_days.where("every_seconds IS NULL").select(
        "schedule_id", "job_id", "from_second"
    )
    seconds_to_deadline = (
        f"greatest(chain_seconds, pmod({limits.finish_by} - from_second, {DAY}))"
    )
    return (
        lookup(once_a_day.distinct(), chains.where("known"), ["job_id"])
        .withColumn("deadline", expr(f"from_second + {seconds_to_deadline}"))
        .selectExpr(
            "*",
            f"-(least(from_second, {limits.max_shift}) div {SLOT}) AS earliest",
            f"least({seconds_to_deadline} - chain_seconds, {DAY - 1} - from_second, {limits.max_shift}) "
            f"div {SLOT} AS latest",
        )
    )


def _load(demand: DataFrame, plan: DataFrame) -> DataFrame:
    """Return a plan's `load` per resource and slot, with the resource's total load as `size`."""
    slot_loads = (
        lookup(
            demand,
            plan.select("schedule_id", "shift").hint("merge"),
            ["schedule_id"],
            "left",
        )
        .groupBy("resource", _shift_slot("coalesce(shift, 0)").alias("slot"))
        .agg(F.sum("demand").alias("load"))
    )
    return materialize(
        slot_loads.withColumn(
            "size", F.sum("load").over(Window.partitionBy("resource"))
        )
    )


def _load_metrics(load: DataFrame) -> Row:
    database_filter = f"FILTER (WHERE resource != '{_SCHEDULER}')"
    metrics = load.selectExpr(
        "sum(load * load / sqrt(size)) AS cost",
        f"max(load) FILTER (WHERE resource = '{_SCHEDULER}') AS peak",
        f"sum(load * load) {database_filter} / sum(load) {database_filter} AS contention",
    )
    return metrics.fillna(0.0).first()


def _improve_plan(
    plan: DataFrame,
    demand: DataFrame,
    load: DataFrame,
    iteration: int,
    move_rate: float,
) -> DataFrame:
    """Return an updated plan after comparing each schedule's shift with a few candidate shifts."""

    def random_int(salt: int, upper_bound: Column) -> Column:
        return pmod(xxhash64("schedule_id", lit(iteration), lit(salt)), upper_bound)

    num_shifts = expr("latest - earliest + 1")
    sampled_shifts = (
        col("earliest") + random_int(i, num_shifts) for i in range(_CANDIDATES_PER_PASS)
    )
    candidates = plan.select(
        "schedule_id",
        "shift",
        explode(array_distinct(array("shift", *sampled_shifts))).alias("offer"),
    )
    # At the current shift, exclude the schedule's own demand from the load.
    competing_load = (
        "sum(demand * greatest(load - if(offer = shift, demand, 0), 0) / sqrt(size))"
    )
    candidate_demand = lookup(demand, candidates.hint("merge"), ["schedule_id"])
    best_candidates = (
        lookup(
            candidate_demand.withColumn("slot", _shift_slot("offer")),
            load.hint("merge"),
            _RESOURCE_SLOT_KEY,
            "left",
        )
        .groupBy("schedule_id", "shift", "offer")
        .agg(expr(f"round(coalesce({competing_load}, 0), 9) AS met"))
        .groupBy("schedule_id")
        .agg(
            expr("min(struct(met, abs(offer), offer)).offer AS offer"),
            expr(
                "1 - try_divide(min(met), min(met) FILTER (WHERE offer = shift)) AS gain"
            ),
        )
    )
    uniform_sample = random_int(_CANDIDATES_PER_PASS, lit(1000)) / 1000
    should_move = (col("gain") > _MIN_GAIN) & (uniform_sample < col("gain") * move_rate)
    new_shift = when(should_move, col("offer")).otherwise(col("shift"))
    scored_plan = plan.join(best_candidates.hint("merge"), "schedule_id", "left")
    return materialize(scored_plan.withColumn("shift", new_shift).select(plan.columns))


def _shift_slot(offset_expr: str) -> Column:
    """Add an offset to `slot`, wrapping around the week so no load is lost at its boundaries."""
    return expr(f"pmod(slot + {offset_expr}, {_WEEK_SLOTS})")
