"""Analyze the control flow between job steps as a single graph across all jobs.

Each step has a success branch and a failure branch. A node is the struct (job_id, step_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_add,
    try_divide,
    when,
)

from jobmart.codes import END_WELL, FAILED, GO_TO_STEP, NEXT_STEP, SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.operators import graphs
from jobmart.operators.log import deduplicate_log
from jobmart.operators.skew import lookup
from jobmart.parallel import run_in_parallel
from jobmart.sources.scratch import materialize, tidy

_STEP_KEYS = ["job_id", "step_id"]


def get_step_branches(job_steps: DataFrame) -> DataFrame:
    """Return each step's success and failure branches as two rows, distinguished by `on_success`.

    `ends_well` marks a branch that ends the job successfully. `target` is null unless the branch
    leads to a defined step.
    """

    def build_branch(prefix: str) -> Column:
        action = col(f"{prefix}_action")
        target_step_id = when(action == NEXT_STEP, try_add("step_id", lit(1)))
        return struct(
            lit(prefix == "on_success").alias("on_success"),
            (action == END_WELL).alias("ends_well"),
            target_step_id.when(action == GO_TO_STEP, col(f"{prefix}_step_id")).alias(
                "named"
            ),
        )

    branches = job_steps.select(
        *_STEP_KEYS, inline(array(build_branch("on_success"), build_branch("on_fail")))
    )
    defined_steps = job_steps.selectExpr(
        "job_id", "step_id AS named", "step_id AS target"
    )
    return lookup(branches, defined_steps, ["job_id", "named"], "left").drop("named")


def step_links(job_steps: DataFrame) -> DataFrame:
    """Return the branches that lead to a defined step."""
    return materialize(get_step_branches(job_steps).dropna())


def step_flow_reachability(jobs: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Return each step's minimum hops from the start, with success-path and cycle flags."""
    steps = lookup(job_steps, jobs.select("job_id", "start_step_id"), ["job_id"])
    links = step_links(steps)
    start_steps = steps.where("step_id = start_step_id")
    reachable_steps, cyclic_steps = run_in_parallel(
        jobs.sparkSession,
        lambda: _find_reachable_steps(start_steps, links),
        lambda: _find_cyclic_steps(links),
    )
    return (
        steps.select(*_STEP_KEYS)
        .join(reachable_steps, _STEP_KEYS, "left")
        .join(cyclic_steps.withColumn("in_loop", lit(True)), _STEP_KEYS, "left")
        .fillna(False)
    )


def success_path_etas(
    running_jobs: DataFrame,
    jobs: DataFrame,
    job_steps: DataFrame,
    step_baselines: DataFrame,
) -> DataFrame:
    """Estimate each running job's remaining time from the steps left on its success path."""
    running_jobs = materialize(running_jobs.select("job_id", "last_executed_step_id"))
    remaining_steps, baselines = run_in_parallel(
        jobs.sparkSession,
        lambda: _find_remaining_steps(running_jobs, jobs, job_steps),
        lambda: materialize(step_baselines),
    )
    path_totals = (
        remaining_steps.join(baselines, _STEP_KEYS, "left")
        .groupBy("job_id")
        .agg(
            count("*").alias("steps_left"),
            expr("count_if(avg_duration_seconds IS NULL) AS steps_without_baseline"),
            F.sum("avg_duration_seconds").alias("remaining_seconds"),
        )
    )
    counts = (
        coalesce_zero(c).cast("int").alias(c)
        for c in ("steps_left", "steps_without_baseline")
    )
    return running_jobs.join(path_totals, "job_id", "left").select(
        "job_id", *counts, "remaining_seconds"
    )


def step_flow_success_odds(log: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Estimate the success probability of each step, and of a run that is about to execute it."""
    success_rates = (
        deduplicate_log(
            log.where(col("run_status").isin(FAILED, SUCCEEDED)),
            *_STEP_KEYS,
            "run_status",
        )
        .groupBy(*_STEP_KEYS)
        .agg(
            expr(
                f"(count_if(run_status = {SUCCEEDED}) + 1) / (count(*) + 2) AS step_chance"
            )
        )
    )
    step_probs = job_steps.select(*_STEP_KEYS).join(success_rates, _STEP_KEYS, "left")
    step_probs = materialize(step_probs.fillna(0.5, "step_chance"))
    branch_prob = expr("if(on_success, step_chance, 1 - step_chance)")
    transitions = (
        get_step_branches(job_steps)
        .join(step_probs, _STEP_KEYS)
        .withColumn("chance", branch_prob)
    )
    return step_probs.join(
        _solve_success_probabilities(transitions), _STEP_KEYS, "left"
    ).fillna(0.0, "run_chance")


def _find_reachable_steps(start_steps: DataFrame, links: DataFrame) -> DataFrame:
    # Search two copies of the graph at once; the `clean` copy has only the success links.
    clean_flag = explode(lit([False, True]))
    seeds = _build_seeds(start_steps.withColumn("clean", clean_flag), "clean")
    tagged_links = links.withColumn("clean", clean_flag).where(
        "on_success OR NOT clean"
    )
    return (
        graphs.compute_min_hops(seeds, _build_edges(tagged_links, "clean"))
        .groupBy("node.job_id", "node.step_id")
        .agg(
            F.min("hops").alias("min_hops"),
            bool_or("node.clean").alias("on_success_path"),
        )
    )


def _find_cyclic_steps(links: DataFrame) -> DataFrame:
    # Every cycle has a backward link and stays within the step range of its job's backward links.
    step_ranges = links.where("target <= step_id").groupBy("job_id")
    step_ranges = step_ranges.agg(
        F.min("target").alias("low"), F.max("step_id").alias("high")
    )
    in_range = expr(
        "least(step_id, target) >= low AND greatest(step_id, target) <= high"
    )
    return graphs.loops(
        _build_edges(lookup(links, step_ranges, ["job_id"], condition=in_range))
    ).select("node.*")


def _find_remaining_steps(
    running_jobs: DataFrame, jobs: DataFrame, job_steps: DataFrame
) -> DataFrame:
    steps = lookup(job_steps, running_jobs, ["job_id"])
    success_links = step_links(steps).where("on_success")
    unstarted_job_steps = lookup(
        steps.where("last_executed_step_id IS NULL"), jobs, ["job_id"]
    )
    last_step_links = lookup(success_links, running_jobs, ["job_id"]).where(
        "step_id = last_executed_step_id"
    )
    next_steps = unstarted_job_steps.where("step_id = start_step_id").select(
        *_STEP_KEYS
    )
    next_steps = next_steps.union(last_step_links.select("job_id", "target"))
    return graphs.compute_min_hops(
        _build_seeds(next_steps), _build_edges(success_links)
    ).select("node.*")


@tidy
def _solve_success_probabilities(moves: DataFrame) -> DataFrame:
    """Solve the absorbing Markov chain exactly by state elimination.

    Each iteration replaces a transition into a step that ranks below all its targets with that
    step's outgoing transitions, until all transitions are terminal. Ranking by lowest set bit
    eliminates every other step of a linear chain, so the iteration count is logarithmic in its
    length and the number of transitions stays small.
    """
    step_window = Window.partitionBy(*_STEP_KEYS)
    rank_expr = "array({0} & -{0}, hash({0}))".format
    has_lowest_rank = expr(
        f"every(target IS NULL OR {rank_expr('step_id')} < {rank_expr('target')})"
    )
    while True:
        moves = _normalize_transitions(moves).withColumn(
            "bypassed", has_lowest_rank.over(step_window)
        )
        moves = materialize(moves)
        if moves.dropna().isEmpty():
            return moves.where("ends_well").selectExpr(
                *_STEP_KEYS, "chance AS run_chance"
            )
        outgoing_transitions = moves.where("bypassed").selectExpr(
            "job_id", "step_id AS target", "struct(target, ends_well, chance) AS next"
        )
        moves = lookup(
            moves, outgoing_transitions, ["job_id", "target"], "left"
        ).selectExpr(
            *_STEP_KEYS,
            "nvl2(next, next.target, target) AS target",
            "coalesce(next.ends_well, ends_well) AS ends_well",
            "chance * coalesce(next.chance, 1) AS chance",
        )


def _normalize_transitions(moves: DataFrame) -> DataFrame:
    """Merge transitions per step and destination, remove self-loops and renormalize probabilities.

    A step with only self-loops is treated as a certain failure.
    """
    is_self_loop = "target <=> step_id"
    merged = moves.groupBy(
        *_STEP_KEYS, expr(f"if({is_self_loop}, NULL, target) AS target"), "ends_well"
    )
    merged = merged.agg(expr(f"sum(if({is_self_loop}, 0, chance)) AS chance"))
    exit_prob = F.sum("chance").over(Window.partitionBy(*_STEP_KEYS))
    is_terminal_failure = expr("double(target IS NULL AND NOT ends_well)")
    return merged.withColumn(
        "chance", coalesce(try_divide("chance", exit_prob), is_terminal_failure)
    )


def _build_node(step_column: str, tags: tuple[str, ...]) -> Column:
    return struct("job_id", col(step_column).alias("step_id"), *tags)


def _build_seeds(steps: DataFrame, *tags: str) -> DataFrame:
    return steps.select(
        lit(0).alias("origin"), _build_node("step_id", tags).alias("node")
    )


def _build_edges(links: DataFrame, *tags: str) -> DataFrame:
    return links.select(
        _build_node("step_id", tags).alias("src"),
        _build_node("target", tags).alias("dst"),
    )
