"""Ingest extracts into clean landing tables, as a full load or as incremental log batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.log import decode, decode_history, history_quarantine
from jobmart.parallel import run_in_parallel
from jobmart.sources.extracts import Extracts
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import EXTRACTS, INPUTS, QUARANTINE
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import Table, week_partition_filter, collect_distinct_weeks

_SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, "
    "rows_landed bigint"
)


def ingest_sources(spark: SparkSession, extracts: Extracts, target: str) -> DataFrame:
    """Overwrite the nine landing tables under `target` and return row counts for each.

    Rows are deduplicated, and log rows that cannot be decoded are quarantined. All nine schemas
    are validated before any table is written.
    """
    inputs = run_in_parallel(
        spark, *(partial(getattr, extracts, name) for name in EXTRACTS)
    )

    def ingest_table(name: str, df: DataFrame) -> tuple[str, int, int, int, int]:
        rows_read, rows_rejected = df.count(), 0
        if name == "job_history":
            quarantine = Table(spark, target, QUARANTINE)
            quarantine.replace(history_quarantine(df))
            rows_rejected = quarantine.read().count()
            df = decode(df).select(df.columns)
        table = Table(spark, target, EXTRACTS[name])
        table.replace(_sort_partitions_by_job(df.distinct()))
        rows_landed = table.read().count()
        return (
            name,
            rows_read,
            rows_read - rows_rejected - rows_landed,
            rows_rejected,
            rows_landed,
        )

    counts = run_in_parallel(
        spark, *(partial(ingest_table, *args) for args in zip(EXTRACTS, inputs))
    )
    return create_literal_df(spark, counts, _SUMMARY_SCHEMA)


def read_landed_sources(spark: SparkSession, target: str) -> Extracts:
    """Read the tables written by `ingest_sources` or `collect_tables` as input for other jobs."""
    return Extracts(
        lambda name: Table(spark, target, INPUTS[name]).read(), conformed=True
    )


def filter_unarchived(decoded: DataFrame, archive: Table) -> DataFrame:
    """Return rows not in the archive, scanning only the week partitions of their end times."""
    if not archive.exists():
        return decoded
    archived = archive.scan().where(
        week_partition_filter(collect_distinct_weeks(decoded, "end_time"))
    )
    return decoded.join(archived, "instance_id", "left_anti")


def land_log(
    job_history: DataFrame,
    history_log: Table,
    quarantine: Table,
    archive: Table | None = None,
) -> DataFrame:
    """Insert a batch into the log table, quarantine invalid rows, and return the decoded rows.

    Rows already moved to `archive` are skipped.
    """
    decoded = decode_history(job_history)
    decoded = materialize(filter_unarchived(decoded, archive) if archive else decoded)
    run_in_parallel(
        history_log.spark,
        lambda: history_log.add_new(decoded),
        lambda: quarantine.add_new(history_quarantine(job_history)),
    )
    return decoded


def _sort_partitions_by_job(df: DataFrame) -> DataFrame:
    """Sort each partition by `job_id`, if present, so reads filtered by job can skip pages."""
    return df.sortWithinPartitions("job_id") if "job_id" in df.columns else df
