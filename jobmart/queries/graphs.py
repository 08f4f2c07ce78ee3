"""Queries that traverse the job launch graph and the step control-flow graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.times import timestamp_lit
from jobmart.operators import launches, step_flows
from jobmart.queries.common import CLOCK, Source, open_extracts, open_history


def job_launch_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return launch edges parsed from step commands, including unresolved job names."""
    return open_history(spark, source).launches


def launch_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the launch graph's transitive closure: the downstream jobs a failure affects."""
    return launches.launch_closure(open_history(spark, source).launches)


def launch_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find the launch graph's connected components: jobs that must be moved or paused together."""
    history = open_history(spark, source)
    return launches.launch_families(history.launches, history.extracts.jobs)


def launch_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of jobs that form cycles in the launch graph."""
    return launches.launch_cycles(open_history(spark, source).launches)


def launch_chain_etas(
    spark: SparkSession, source: Source, clock: datetime = CLOCK
) -> DataFrame:
    """Estimate start and finish times for each running job's pending downstream jobs."""
    history = open_history(spark, source)
    return launches.launch_chain_etas(
        history.running_jobs, history.launches, history.profiles, timestamp_lit(clock)
    )


def launch_run_links(spark: SparkSession, source: Source) -> DataFrame:
    """Match each executed launch step to the child job run it started, if any."""
    history = open_history(spark, source)
    return launches.launch_run_links(history.log, history.launches)


def launch_cascades(spark: SparkSession, source: Source) -> DataFrame:
    """Return each observed chain of launched runs, from its root run to its latest end time."""
    history = open_history(spark, source)
    return launches.launch_cascades(history.log, history.launches)


def step_flow_reachability(spark: SparkSession, source: Source) -> DataFrame:
    """Identify unreachable steps, cycles and steps outside the success path."""
    extracts = open_extracts(spark, source)
    return step_flows.step_flow_reachability(extracts.jobs, extracts.job_steps)


def success_path_etas(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each running job's remaining time from the steps on its success path."""
    history = open_history(spark, source).of_running_jobs()
    jobs = history.extracts.jobs
    job_steps = history.extracts.job_steps
    return step_flows.success_path_etas(
        history.running_jobs, jobs, job_steps, history.step_baselines
    )


def step_flow_success_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that a run succeeds, given its current step."""
    history = open_history(spark, source)
    return step_flows.step_flow_success_odds(history.log, history.extracts.job_steps)
