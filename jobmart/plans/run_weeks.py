"""Find the run weeks affected by new log rows, so incremental updates can prune the log scan.

Updates operate on run weeks: a `job_id` and a `run_week` in which some of its runs started. The
log table is partitioned by end week. A small index maps each job and start week to the end weeks
of its successful rows, which identifies the partitions to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from jobmart.codes import OUTCOME_STEP_ID, SUCCEEDED
from jobmart.functions.times import week_start
from jobmart.operators.skew import lookup
from jobmart.sources.layouts import Layout
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import Table, week_partition_filter, collect_distinct_weeks

RUN_WEEK_KEYS = ["job_id", "run_week"]

_INDEX_ENTRY_SCHEMA = "job_id string, is_run boolean, start_week date, end_week date"


class LogIndex:
    """Partition index for a log table. Entries for deleted rows remain, affecting only performance."""

    def __init__(self, log: Table, location: str):
        key = ("job_id", "is_run", "start_week", "end_week")
        self._log = log
        self._entries = Table(
            log.spark,
            location,
            Layout(f"{log.layout.name}_index", _INDEX_ENTRY_SCHEMA, key),
        )

    def add(self, new_rows: DataFrame) -> None:
        """Index rows already written to the log, or the full log if the index does not exist yet."""
        self._entries.add_new(
            _entries(new_rows if self._entries.exists() else self._log.read())
        )

    def run_weeks(self) -> DataFrame:
        """Return all indexed run weeks, possibly with duplicates."""
        return self._runs().select(RUN_WEEK_KEYS)

    def affected_by(self, new_rows: DataFrame) -> DataFrame:
        """Return the run weeks containing a run that overlaps the start week of any new row."""
        start_weeks = _entries(new_rows).select("job_id", "start_week")
        overlaps_run = expr("start_week BETWEEN run_week AND end_week")
        return lookup(
            self._runs(), start_weeks, ["job_id"], "left_semi", overlaps_run
        ).select(RUN_WEEK_KEYS)

    def rows_of(self, run_weeks: DataFrame) -> DataFrame:
        """Read the successful runs in `run_weeks` and all steps that may have started during them."""
        runs = (
            self._runs()
            .join(run_weeks, RUN_WEEK_KEYS, "left_semi")
            .toDF(*RUN_WEEK_KEYS, "last_week")
        )
        in_range = expr(
            "start_week BETWEEN run_week AND if(is_run, run_week, last_week)"
        )
        required_entries = materialize(
            lookup(self._entries.read(), runs, ["job_id"], "left_semi", in_range)
        )
        partition_filter = week_partition_filter(
            collect_distinct_weeks(required_entries, "end_week")
        )
        log_df = _with_index_columns(self._log.scan().where(partition_filter))

        def filter_required(df: DataFrame) -> DataFrame:
            return lookup(df, required_entries, required_entries.columns, "left_semi")

        scanned_entries = (
            self._entries.read()
            .withColumnRenamed("end_week", "week")
            .where(partition_filter)
        )
        if required_entries.count() * 2 > scanned_entries.count():
            # Keep the extra steps: they match no run, and filtering would shuffle all step rows.
            log_df = filter_required(log_df.where("is_run")).unionByName(
                log_df.where("NOT is_run")
            )
        else:
            log_df = filter_required(log_df)
        return log_df.select(self._log.layout.columns)

    def _runs(self) -> DataFrame:
        runs = self._entries.read().where("is_run")
        return runs.selectExpr("job_id", "start_week AS run_week", "end_week")


def _with_index_columns(df: DataFrame) -> DataFrame:
    return df.where(col("run_status") == SUCCEEDED).withColumns(
        {
            "is_run": col("step_id") == OUTCOME_STEP_ID,
            "start_week": week_start("start_time"),
            "end_week": week_start("end_time"),
        }
    )


def _entries(df: DataFrame) -> DataFrame:
    return (
        _with_index_columns(df)
        .select("job_id", "is_run", "start_week", "end_week")
        .distinct()
    )
