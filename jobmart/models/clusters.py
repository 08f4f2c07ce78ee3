"""Cluster jobs with similar behaviour so that they can share alert settings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log1p

from jobmart.codes import FAILED
from jobmart.operators.log import deduplicate_log, filter_outcomes
from jobmart.sources.scratch import materialize

FEATURES = ["log_runs", "mean_log_seconds", "log_range", "failure_share"]


def job_behaviour(log: DataFrame, min_runs: int = 5) -> DataFrame:
    """Compute per-job features for run count, mean duration, duration range and failure rate."""
    log_seconds = log1p("duration_seconds")
    return (
        deduplicate_log(
            filter_outcomes(log), "job_id", "duration_seconds", "run_status"
        )
        .groupBy("job_id")
        .agg(
            count("*").alias("runs"),
            avg(log_seconds).alias("mean_log_seconds"),
            (F.max(log_seconds) - F.min(log_seconds)).alias("log_range"),
            expr(f"count_if(run_status = {FAILED}) / count(*) AS failure_share"),
        )
        .where(col("runs") >= min_runs)
        .withColumn("log_runs", F.log("runs"))
        .select("job_id", *FEATURES)
    )


def job_profile_clusters(
    log: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each job's features and its k-means `cluster`, fitted on standardised features."""
    jobs = materialize(job_behaviour(log))
    if jobs.isEmpty():
        return jobs.withColumn("cluster", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=n_clusters, seed=seed, tol=0.02, predictionCol="cluster"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(jobs)
        .transform(jobs)
        .select(*jobs.columns, "cluster")
    )
