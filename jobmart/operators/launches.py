"""Job launch dependencies: the graph parsed from step commands and the chains seen in the log.

`launches` is the result of `job_launch_edges`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    min_by,
)

from jobmart.codes import FAILED, OUTCOME_STEP_ID, SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.text import extract_launched_job_names, normalise_job_name
from jobmart.functions.times import add_seconds, round_to_minute, seconds_between
from jobmart.operators import graphs
from jobmart.operators.activity import avg_seconds_after
from jobmart.operators.attempts import with_run_ids
from jobmart.operators.intervals import join_first_event_within
from jobmart.operators.log import (
    deduplicate_matching_rows,
    filter_outcomes,
    filter_steps,
)
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize, materialize_all

_STEP_KEYS = ["job_id", "step_id"]


def job_launch_edges(jobs: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Map steps to the jobs they launch. `child_job_id` is null if no job matches `child_name`."""
    references = job_steps.select(
        *_STEP_KEYS,
        explode_outer(extract_launched_job_names("command")).alias("child_name"),
    )
    references = (
        references.dropna()
        .distinct()
        .withColumn("key", normalise_job_name("child_name"))
    )
    children = jobs.select(
        normalise_job_name("name").alias("key"), col("job_id").alias("child_job_id")
    )
    return lookup(references, children, ["key"], "left").drop("key")


def launch_closure(launches: DataFrame) -> DataFrame:
    """Return the transitive closure of the launch graph, with the minimum `hops` for each pair."""
    edges = materialize(_job_edges(launches))
    reachable = graphs.compute_min_hops(edges.toDF("origin", "node"), edges)
    return reachable.selectExpr(
        "origin AS job_id", "node AS downstream_job_id", "hops + 1 AS hops"
    )


def launch_families(launches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign each job to a family: its weakly connected component in the launch graph."""
    edges = _job_edges(lookup(launches, jobs, ["job_id"], "left_semi"))
    components = graphs.connected_components(edges).toDF("job_id", "component")
    family_id = coalesce("component", "job_id").alias("family_id")
    members = jobs.join(components, "job_id", "left").select("job_id", family_id)
    return _with_group_size(members, "family_id", "family_size")


def launch_cycles(launches: DataFrame) -> DataFrame:
    """Return the jobs on launch cycles, grouped by strongly connected component."""
    edges = materialize(_job_edges(launches))
    cyclic_jobs = graphs.loops(edges).toDF("job_id", "loop_id")
    self_loops = edges.where("src = dst").selectExpr(
        "src AS job_id", "true AS launches_itself"
    )
    with_sizes = _with_group_size(cyclic_jobs, "loop_id", "loop_size")
    return with_sizes.join(self_loops, "job_id", "left").fillna(False)


def build_launch_delay_edges(
    launches: DataFrame, profiles: DataFrame, after_step: Column
) -> DataFrame:
    """Build job edges whose `weight` is the average time from the end of `after_step` to launch."""
    delay = coalesce_zero(avg_seconds_after(after_step, before=col("step_id")))
    with_profiles = lookup(
        _filter_resolved_launches(launches), profiles, ["job_id"], "left"
    )
    return with_profiles.select("job_id", "child_job_id", delay).toDF(
        "src", "dst", "weight"
    )


def launch_chain_etas(
    running: DataFrame, launches: DataFrame, profiles: DataFrame, as_of: Column
) -> DataFrame:
    """Estimate start and finish times of each running job's pending launches, at any depth."""
    launches, profiles = materialize_all(launches, profiles)
    last_step = coalesce_zero("last_executed_step_id")
    pending = lookup(
        launches, running, ["job_id"], condition=col("step_id") > last_step
    )
    paths = graphs.shortest_paths(
        build_launch_delay_edges(pending, profiles, last_step).toDF(
            "origin", "node", "cost"
        ),
        build_launch_delay_edges(launches, profiles, lit(0)),
        avoid_origin=True,
    )
    estimated_end = add_seconds(as_of, expr("cost + average_duration_seconds"))
    return lookup(
        paths, profiles.withColumnRenamed("job_id", "node"), ["node"], "left"
    ).select(
        col("origin").alias("job_id"),
        col("node").alias("downstream_job_id"),
        col("cost").alias("starts_in_seconds"),
        round_to_minute(estimated_end).alias("EstimatedCompletion"),
    )


def launch_run_links(
    log: DataFrame, launches: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Match each successful launch step to the first child run within `within_seconds`, if any."""
    children = materialize(
        _filter_resolved_launches(launches)
        .select(*_STEP_KEYS, "child_job_id")
        .distinct()
    )
    executed = deduplicate_matching_rows(
        filter_steps(log, SUCCEEDED), children, _STEP_KEYS, "start_time"
    )
    executed = lookup(executed, children, _STEP_KEYS)
    child_runs = filter_outcomes(log).selectExpr(
        "job_id AS child_job_id",
        "struct(start_time AS at, instance_id, run_status) AS event",
    )
    linked = join_first_event_within(
        executed, child_runs, ["child_job_id"], "start_time", within_seconds
    )
    return linked.select(
        "instance_id",
        "child_job_id",
        *_STEP_KEYS,
        col("event.instance_id").alias("child_instance_id"),
        col("event.run_status").alias("child_status"),
        seconds_between("start_time", "event.at").cast("int").alias("delay_seconds"),
    )


def launch_cascades(log: DataFrame, launches: DataFrame) -> DataFrame:
    """Return the run count, failure count, depth and end time of each root run's launch cascade."""
    launches = materialize(_filter_resolved_launches(launches))
    log = materialize(_filter_launch_log(log, launches))
    links = launch_run_links(log, launches).join(with_run_ids(log), "instance_id")
    links = links.selectExpr("run_id AS src", "child_instance_id AS dst").where(
        "src != dst"
    )
    links = materialize(links.distinct())

    roots = links.select("src").subtract(links.select("dst"))
    reachable = graphs.compute_min_hops(
        roots.selectExpr("src AS origin", "src AS node"), links
    )
    return (
        lookup(
            reachable,
            filter_outcomes(log).withColumnRenamed("instance_id", "node"),
            ["node"],
        )
        .groupBy(col("origin").alias("instance_id"))
        .agg(
            min_by("job_id", "hops").alias("job_id"),
            min_by("start_time", "hops").alias("start_time"),
            count("*").alias("runs"),
            count_if(col("run_status") == FAILED).alias("failed_runs"),
            F.max("hops").alias("depth"),
            F.max("end_time").alias("cascade_end"),
        )
    )


def _filter_launch_log(log: DataFrame, launches: DataFrame) -> DataFrame:
    """Return deduplicated log rows for launch steps and for parent and child job outcomes."""
    keys_expr = f"stack(3, job_id, step_id, job_id, {OUTCOME_STEP_ID}, child_job_id, {OUTCOME_STEP_ID})"
    relevant_steps = launches.selectExpr(keys_expr).toDF(*_STEP_KEYS)
    return deduplicate_matching_rows(
        log, relevant_steps, _STEP_KEYS, "start_time", "end_time", "run_status"
    )


def _filter_resolved_launches(launches: DataFrame) -> DataFrame:
    return launches.dropna(subset="child_job_id")


def _job_edges(launches: DataFrame) -> DataFrame:
    return (
        _filter_resolved_launches(launches)
        .selectExpr("job_id AS src", "child_job_id AS dst")
        .distinct()
    )


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return lookup(
        df, df.groupBy(group_col).agg(count("*").alias(size_col)), [group_col]
    )
