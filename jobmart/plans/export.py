"""Export the history as a single denormalized dataset for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from jobmart.functions.times import day_of
from jobmart.operators.history import RUN_KEYS, join_runs, run_block, step_baselines
from jobmart.operators.skew import lookup
from jobmart.plans.history import History
from jobmart.sources import files
from jobmart.sources.layouts import Layout

HISTORY_REPORT = Layout(
    "history_report",
    "job_id string, job_instance bigint, step_id int, start_time timestamp_ntz, "
    "duration_seconds int, job_name string, step_name string, run_day date, "
    "is_complete boolean, seconds_over_baseline int",
)


def history_report(history: History) -> DataFrame:
    """Enrich step executions with names, run date, run completeness and time over baseline."""
    step_keys = ["job_id", "step_id"]
    runs = history.job_runs.select(*RUN_KEYS, day_of("start_time").alias("run_day"))
    complete_runs = history.complete_runs.select(
        *RUN_KEYS, lit(True).alias("is_complete")
    )
    step_names = history.extracts.job_steps.select(*step_keys, "step_name")
    baselines = step_baselines(history.step_runs, history.complete_runs)

    # Replicate names and baselines to each block of runs so all three joins share one shuffle.
    blocks = runs.select("job_id", run_block().alias("_block")).distinct()
    jobs, steps = (
        lookup(blocks, table, ["job_id"]).withColumnsRenamed(
            {"job_id": "_job", "step_id": "_step"}
        )
        for table in (
            history.job_dim.selectExpr("job_id", "name AS job_name"),
            step_names.join(baselines, step_keys, "full"),
        )
    )
    in_block = expr("job_id = _job") & (run_block() == col("_block"))
    return (
        join_runs(
            history.step_runs, join_runs(runs, complete_runs, "left").fillna(False)
        )
        .join(jobs, in_block)
        .drop("_job", "_block")
        .join(steps, in_block & expr("step_id BETWEEN _step AND _step"), "left")
        .withColumn(
            "seconds_over_baseline", expr("duration_seconds - avg_duration_seconds")
        )
        .select(HISTORY_REPORT.columns)
    )


def export_history(history: History, target: str) -> None:
    """Write the report as Parquet partitioned by `run_day`, replacing any previous export.

    The report is written to a staging directory and swapped with the previous export only once
    complete. If the swap is interrupted, the next export recovers from it before writing.
    """
    sc = history.job_dim.sparkSession.sparkContext
    live_path, staging_path, backup_path = (
        _folder(target, prefix) for prefix in ("", "_idle_", "_parked_")
    )

    def restore_or_recycle_backup() -> None:
        if files.exists(sc, backup_path):
            files.rename(
                sc,
                backup_path,
                staging_path if files.exists(sc, live_path) else live_path,
            )

    restore_or_recycle_backup()
    report = history_report(history).sortWithinPartitions(
        "run_day", *RUN_KEYS, "step_id"
    )
    writer = report.write.partitionBy("run_day").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(staging_path, mode="overwrite", compression="zstd")
    if files.exists(sc, live_path):
        files.rename(sc, live_path, backup_path)
    files.rename(sc, staging_path, live_path)
    restore_or_recycle_backup()


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read an exported report using its declared schema."""
    df = spark.read.schema(HISTORY_REPORT.schema).parquet(_folder(target))
    return df.select(HISTORY_REPORT.columns)


def _folder(target: str, prefix: str = "") -> str:
    return f"{target}/{prefix}{HISTORY_REPORT.name}"
