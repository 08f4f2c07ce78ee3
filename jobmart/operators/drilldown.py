"""Single-job drill-down queries for troubleshooting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, upper

from jobmart.operators import ordered
from jobmart.operators.log import EXECUTION_COLUMNS, decode, deduplicate_log


def get_most_frequent_job_id(df: DataFrame) -> str | None:
    """Return the job id with the most rows (the lowest id on a tie), or None if `df` is empty."""
    top_row = df.groupBy("job_id").count().orderBy(desc("count"), "job_id").first()
    return top_row and top_row.job_id


def job_history_detail(job_history: DataFrame, job_id: str | None) -> DataFrame:
    """Return one job's full decoded log, including outcomes and steps of every status."""
    return deduplicate_log(
        decode(_filter_by_job(job_history, job_id)),
        "step_id",
        "step_name",
        *EXECUTION_COLUMNS,
    )


def job_drilldown(
    stage: DataFrame,
    job_id: str | None,
    order_cols: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Return one job's rows from any history stage, sorted and numbered from 1 as `position`."""
    job_rows = _filter_by_job(stage, job_id)
    numbered = ordered.with_cumulative_aggregates(
        job_rows, [], order_cols, descending=descending, position=ordered.total(1)
    )
    return numbered.select("position", *stage.columns).orderBy("position")


def _filter_by_job(df: DataFrame, job_id: str | None) -> DataFrame:
    return df.where(col("job_id") == upper(lit(job_id)))
