"""Archive old rows from the log table and map the resulting changes in run numbers."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from jobmart.functions.times import timestamp_lit, week_start
from jobmart.operators import history, ordered
from jobmart.operators.log import decode_history
from jobmart.plans import merge
from jobmart.plans.ingest import filter_unarchived
from jobmart.plans.run_weeks import LogIndex
from jobmart.sources.mart import Mart
from jobmart.sources.scratch import tidy
from jobmart.sources.tables import collect_distinct_weeks

_logger = logging.getLogger(__name__)


@tidy
def store_log(mart: Mart, job_history: DataFrame) -> None:
    """Insert decoded rows that are not already in the log table or the archive."""
    unarchived = filter_unarchived(decode_history(job_history), mart.history_archive)
    mart.history_log.add_new(unarchived)
    LogIndex(mart.history_log, mart.location).add(unarchived)


@tidy
def archive_history(mart: Mart, before: date) -> None:
    """Archive log rows that ended before the cutoff and rebuild the runs from the remaining rows.

    Rows are deleted from the log only after they are archived, and the archive skips duplicates,
    so retrying after a failure neither loses nor duplicates rows. Downstream history tables also
    contain run numbers, so they are recomputed too if merges have populated them.
    """
    mart.fill_by("merges")
    log = mart.history_log
    is_expired = col("end_time") < timestamp_lit(before)
    expired = (
        log.scan()
        .where(col("week") <= week_start(timestamp_lit(before)))
        .where(is_expired)
    )
    if weeks := collect_distinct_weeks(expired):
        _logger.info("archiving rows of %d weeks", len(weeks))
        mart.history_archive.add_new(expired)
        log.replace_weeks(weeks, lambda existing: existing.where(~is_expired))

    if mart.table(merge.WEEKLY_TOTALS).read().isEmpty():
        mart.job_runs.replace(history.job_runs(log.read(), mart.job_dim.read()))
    else:
        merge.recompute_history(mart)


def run_number_map(mart: Mart) -> DataFrame:
    """Map each run's number in the full log to its number in the retained log (null if archived)."""
    job_dim = mart.job_dim.read()
    retained = history.known_runs(mart.history_log.read(), job_dim).withColumn(
        "kept", lit(1)
    )
    archived = history.known_runs(mart.history_archive.read(), job_dim)
    numbered = ordered.with_cumulative_aggregates(
        retained.union(archived.withColumn("kept", lit(0))),
        ["job_id"],
        history.RUN_ORDER,
        old_job_instance=ordered.total(1),
        kept_so_far=ordered.total("kept"),
    )
    return numbered.selectExpr(
        "job_instance AS instance_id",
        "job_id",
        "start_time",
        "old_job_instance",
        "if(kept = 1, kept_so_far, NULL) AS new_job_instance",
    )
