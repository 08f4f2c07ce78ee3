"""Group related failures and slowdowns into incidents and rank their likely root causes.

The grain is the job-hour, which is anomalous if a step failed, was retried or ran slowly. A
candidate cause is something several job-hours were exposed to: a database, an anomalous upstream
job, an edit or a scheduler restart. A candidate is kept only if the anomaly rate of its exposed
hours is far above those jobs' baseline, so ordinary noise does not flag a busy database. Anomalous
job-hours connected through candidate causes form an incident.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    stddev,
    when,
)

from jobmart.codes import FAILED, RETRIED, SUCCEEDED
from jobmart.functions.times import HOUR, period_number
from jobmart.operators import graphs, ordered
from jobmart.operators.log import filter_steps, deduplicate_repeated_ids
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import materialize, tidy

# Slow-step thresholds: multiple of the typical duration, standard deviations, and extra seconds.
_SLOW_FACTOR = 3
_SLOW_DEVIATIONS = 3
_SLOW_SECONDS = 60
# Exposure window for each kind of cause, in hours after the hour in which it occurred.
_DATABASE_HOURS = 1
_UPSTREAM_HOURS = 1
_RESTART_HOURS = 1
_EDIT_HOURS = 72

_JOB_HOUR_KEY = ["job_id", "hour"]
_CAUSE_KEY = ["cause_kind", "cause"]
_CANDIDATE_KEY = [*_CAUSE_KEY, "since"]


@tidy
def failure_root_causes(
    log: DataFrame,
    jobs: DataFrame,
    job_steps: DataFrame,
    launches: DataFrame,
    sessions: DataFrame,
    min_score: float = 5.0,
) -> DataFrame:
    """Return one row per incident and candidate cause; the most likely has `cause_rank` 1.

    `incident_id` is the log id of the incident's first symptom. `troubled_hours` and
    `expected_hours` are the observed and expected numbers of anomalous hours among the
    `exposed_hours`. `score` is the log-likelihood ratio of an elevated rate to the baseline rate.
    """
    job_hours = _aggregate_job_hours(log, job_steps)
    exposures = materialize(_build_exposures(job_hours, jobs, launches, sessions))
    # Anomalies in a single job are not evidence of a cause shared with other jobs.
    has_support = expr(
        "several_jobs OR cause_kind IN ('edit', 'upstream_job') AND troubled_hours > 1"
    )
    candidates = _score_candidates(exposures, _CANDIDATE_KEY).where(
        has_support & (col("score") >= min_score)
    )
    candidate_exposures = materialize(
        lookup(
            exposures,
            candidates.select(*_CANDIDATE_KEY, "first_symptom"),
            _CANDIDATE_KEY,
        )
    )

    edges = candidate_exposures.selectExpr(
        "explode(array(symptom, trigger)) AS src", "first_symptom AS dst"
    )
    edges = edges.dropna()
    incident_symptoms = materialize(
        edges.selectExpr("src AS node")
        .distinct()
        .join(graphs.connected_components(edges), "node", "left")
        .selectExpr("node AS symptom", "coalesce(component, node) AS incident_id")
    )
    incidents = (
        job_hours.join(incident_symptoms, "symptom")
        .groupBy("incident_id")
        .agg(
            F.min("first_trouble").alias("started_at"),
            F.max("last_trouble").alias("ended_at"),
            count_distinct("job_id").alias("jobs"),
            F.sum("failures").alias("failures"),
            F.sum("slowdowns").alias("slowdowns"),
        )
    )
    incident_lookup = incident_symptoms.toDF("first_symptom", "incident_id").hint(
        "merge"
    )
    incident_exposures = lookup(candidate_exposures, incident_lookup, ["first_symptom"])
    incident_exposures = incident_exposures.drop(
        "since", "trigger", "first_symptom"
    ).distinct()
    causes = _score_candidates(incident_exposures, ["incident_id", *_CAUSE_KEY])
    ranked_causes = ordered.with_cumulative_aggregates(
        causes.withColumn("score", F.round("score", 6)),
        ["incident_id"],
        ["score", *_CAUSE_KEY],
        descending=True,
        cause_rank=ordered.total(1),
    )
    metric_columns = ("troubled_hours", "exposed_hours", "expected_hours", "score")
    return lookup(ranked_causes, incidents, ["incident_id"]).select(
        *incidents.columns, "cause_rank", *_CAUSE_KEY, *metric_columns
    )


def _aggregate_job_hours(log: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Return each job-hour's `databases` and first `symptom`, if any, with the job's `usual_rate`."""
    step_keys = ["job_id", "step_id"]
    columns = (
        "instance_id",
        *step_keys,
        "start_time",
        "end_time",
        "duration_seconds",
        "run_status",
    )
    attempts = deduplicate_repeated_ids(
        filter_steps(log, FAILED, SUCCEEDED, RETRIED).select(*columns)
    )

    log_duration = log1p("duration_seconds")
    margin = greatest(
        stddev(log_duration) * _SLOW_DEVIATIONS, lit(math.log(_SLOW_FACTOR))
    )
    succeeded = col("run_status") == SUCCEEDED
    thresholds = attempts.where(succeeded).groupBy(*step_keys)
    thresholds = thresholds.agg(
        (expm1(avg(log_duration) + margin) + _SLOW_SECONDS).alias("slow_from")
    )
    step_metadata = thresholds.join(
        job_steps.select(*step_keys, "database_name"), step_keys, "full"
    )

    is_slow = succeeded & expr("duration_seconds > slow_from")
    is_anomalous = ~succeeded | is_slow
    job_hours = materialize(
        lookup(attempts, step_metadata, step_keys, "left")
        .groupBy("job_id", period_number("start_time", HOUR).alias("hour"))
        .agg(
            collect_set("database_name").alias("databases"),
            count_if(~succeeded).alias("failures"),
            count_if(is_slow).alias("slowdowns"),
            F.min(when(is_anomalous, col("instance_id"))).alias("symptom"),
            F.min(when(is_anomalous, col("start_time"))).alias("first_trouble"),
            F.max(when(is_anomalous, col("end_time"))).alias("last_trouble"),
            F.max("start_time").alias("last_start"),
        )
    )
    baseline_rates = job_hours.groupBy("job_id").agg(
        expr("(count(symptom) + 1) / (count(*) + 2) AS usual_rate")
    )
    return materialize(lookup(job_hours, baseline_rates, ["job_id"]))


def _build_exposures(
    job_hours: DataFrame, jobs: DataFrame, launches: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per job-hour, anomalous or not, and candidate cause that could affect it.

    For an upstream job, `trigger` is that job's own symptom, which joins the same incident.
    """

    def join_exposed_hours(
        events: DataFrame, window_hours: int, join_keys: list[str]
    ) -> DataFrame:
        events = events.withColumn("since", period_number("happened", HOUR))
        if "hour" in join_keys:
            events = events.selectExpr(
                "*", f"explode(sequence(since, since + {window_hours})) AS hour"
            )
        in_window = expr(
            f"hour BETWEEN since AND since + {window_hours} AND last_start >= happened"
        )
        return lookup(job_hours, events, join_keys, condition=in_window)

    children = (
        launches.select("job_id", "child_job_id")
        .where("job_id != child_job_id")
        .distinct()
    )
    upstream_anomalies = lookup(
        job_hours.dropna(subset="symptom"), children, ["job_id"]
    ).selectExpr(
        "child_job_id AS job_id",
        "job_id AS cause",
        "first_trouble AS happened",
        "symptom AS trigger",
    )
    edits = jobs.selectExpr("job_id", "job_id AS cause", "date_modified AS happened")
    restarts = sessions.selectExpr(
        "CAST(session_id AS STRING) AS cause", "agent_start_date AS happened"
    )
    exposures_by_kind = {
        "database": job_hours.selectExpr("*", "explode(databases) AS cause").selectExpr(
            "*", f"explode(sequence(hour - {_DATABASE_HOURS}, hour)) AS since"
        ),
        # These two grow with the number of jobs, so avoid broadcasting them through the driver.
        "upstream_job": join_exposed_hours(
            upstream_anomalies.hint("merge"), _UPSTREAM_HOURS, _JOB_HOUR_KEY
        ),
        "edit": join_exposed_hours(edits.hint("merge"), _EDIT_HOURS, ["job_id"]),
        "restart": join_exposed_hours(restarts, _RESTART_HOURS, ["hour"]),
    }
    tagged_exposures = (
        df.withColumn("cause_kind", lit(kind)) for kind, df in exposures_by_kind.items()
    )
    exposures = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_exposures
    )
    return exposures.select(
        *_CANDIDATE_KEY, "trigger", *_JOB_HOUR_KEY, "symptom", "usual_rate"
    )


def _score_candidates(exposures: DataFrame, group_keys: list[str]) -> DataFrame:
    anomaly_filter = "FILTER (WHERE symptom IS NOT NULL)"
    counts = exposures.groupBy(*group_keys).agg(
        F.min("symptom").alias("first_symptom"),
        count("symptom").alias("troubled_hours"),
        expr(
            f"min(job_id) {anomaly_filter} < max(job_id) {anomaly_filter} AS several_jobs"
        ),
        count("*").alias("exposed_hours"),
        F.sum("usual_rate").alias("expected_hours"),
    )
    observed = col("troubled_hours")
    expected = col("expected_hours")
    total = col("exposed_hours")
    log_ratio = _log_likelihood_term(observed, expected) + _log_likelihood_term(
        total - observed, total - expected
    )
    return counts.withColumn(
        "score", when(observed > expected, log_ratio).otherwise(0.0)
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one outcome's term of the binomial log-likelihood ratio."""
    return when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
