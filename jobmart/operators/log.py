"""Decode, validate and deduplicate the scheduler's log.

Throughout the package, an argument named `log` is the result of `decode`: valid rows with decoded
timestamps, which may still contain duplicates from redelivery. Each operator calls
`deduplicate_log` after filtering and on only the columns it needs, or skips deduplication where
duplicates cannot change its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, min_by, when

from jobmart.codes import OUTCOME_STEP_ID, SUCCEEDED
from jobmart.functions.numbers import coalesce_zero
from jobmart.functions.packed import (
    is_valid_date,
    is_valid_time,
    unpack_seconds,
    unpack_timestamp,
)
from jobmart.functions.times import add_seconds, timestamp_lit
from jobmart.operators.skew import lookup
from jobmart.sources.layouts import HISTORY_LOG
from jobmart.sources.scratch import materialize

EXECUTION_COLUMNS = (
    "start_time",
    "end_time",
    "duration_seconds",
    "run_status",
    "retries_attempted",
)

_MOST_BROADCAST_IDS = 4_000_000


def decode(job_history: DataFrame) -> DataFrame:
    """Return the valid log rows with `start_time`, `duration_seconds` and `end_time` added."""
    # The fallbacks never apply to a valid row. They mark the columns as non-nullable, which stops
    # the optimizer from decoding each row a second time for a null check before a join.
    decoded_columns = {
        "job_id": coalesce("job_id", lit("")),
        "start_time": coalesce(
            unpack_timestamp("run_date", "run_time"), timestamp_lit(date.min)
        ),
        "duration_seconds": coalesce_zero(unpack_seconds("run_duration")),
    }
    valid_rows = job_history.where(
        reduce(and_, _validation_rules().values())
    ).withColumns(decoded_columns)
    return valid_rows.withColumn(
        "end_time", add_seconds("start_time", "duration_seconds")
    )


def deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `instance_id` and the given columns, dropping duplicate log rows.

    Duplicates are exact copies, so a plain `distinct` is enough. Its map-side aggregation
    collapses heavily duplicated rows before the shuffle.
    """
    return log.select("instance_id", *columns).distinct()


def deduplicate_repeated_ids(df: DataFrame) -> DataFrame:
    """Deduplicate log rows, shuffling only those with a repeated `instance_id`.

    The ids are counted eagerly and the result scans the input twice, so the input should come
    directly from files. If there are too many repeated ids to broadcast, all rows are shuffled.
    """
    keyed = df.withColumn("_id", coalesce_zero("instance_id"))
    duplicate_ids = materialize(
        keyed.groupBy("_id").count().where("count > 1").select("_id")
    )
    duplicate_id_count = duplicate_ids.count()
    if duplicate_id_count == 0:
        return df
    if duplicate_id_count > _MOST_BROADCAST_IDS:
        return df.distinct()
    unique_rows, duplicate_rows = (
        keyed.join(broadcast(duplicate_ids), "_id", how) for how in ("anti", "semi")
    )
    return unique_rows.union(duplicate_rows.distinct()).drop("_id")


def deduplicate_matching_rows(
    log: DataFrame, table: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Apply `deduplicate_log` to `keys` and `columns`, keeping rows whose keys occur in `table`.

    Duplicates must be dropped before a join shuffles them: they compress so well that adaptive
    execution detects no skew. If the table is small enough to broadcast, the planner filters first.
    """
    return lookup(
        deduplicate_log(log, *keys, *columns), table.select(*keys), keys, "left_semi"
    )


def decode_history(job_history: DataFrame) -> DataFrame:
    """Return the deduplicated valid log rows, with decoded times in place of the packed ones."""
    return deduplicate_repeated_ids(decode(job_history).select(HISTORY_LOG.columns))


def history_quarantine(job_history: DataFrame) -> DataFrame:
    """Return distinct invalid log rows with all columns, plus the first failed rule as `reason`."""
    reasons = (
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in _validation_rules().items()
    )
    return (
        job_history.withColumn("reason", coalesce(*reasons))
        .dropna(subset="reason")
        .distinct()
    )


def filter_outcomes(log: DataFrame, *statuses: int) -> DataFrame:
    """Return the run-level outcome rows, optionally restricted to the given statuses."""
    return _filter_by_status(log.where(f"step_id = {OUTCOME_STEP_ID}"), statuses)


def filter_steps(log: DataFrame, *statuses: int) -> DataFrame:
    """Return the step-level rows, optionally restricted to the given statuses."""
    return _filter_by_status(log.where(f"step_id > {OUTCOME_STEP_ID}"), statuses)


def successful_outcomes(log: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the deduplicated outcome rows of successful runs.

    With `in_place`, use `deduplicate_repeated_ids` instead of a full `distinct`.
    """
    outcomes = filter_outcomes(log, SUCCEEDED).select(
        "instance_id", "job_id", *EXECUTION_COLUMNS
    )
    return deduplicate_repeated_ids(outcomes) if in_place else outcomes.distinct()


def successful_steps(log: DataFrame) -> DataFrame:
    """Return successful step executions, one row per job, step and start time.

    If an execution was logged under multiple ids, the values from the lowest id are used.
    """
    first_values = (
        min_by(c, "instance_id").alias(c)
        for c in ("duration_seconds", "retries_attempted")
    )
    return (
        filter_steps(log, SUCCEEDED)
        .groupBy("job_id", "step_id", "start_time")
        .agg(*first_values)
        .withColumn("end_time", add_seconds("start_time", "duration_seconds"))
        .withColumn("run_status", lit(SUCCEEDED))
        .select("job_id", "step_id", *EXECUTION_COLUMNS)
    )


def get_unvalidated_steps(job_history: DataFrame) -> DataFrame:
    """Return raw successful step rows, keeping duplicates and using null for undecodable values."""
    has_valid_timestamp = is_valid_date("run_date") & is_valid_time("run_time")
    return filter_steps(job_history, SUCCEEDED).withColumns(
        {
            "start_time": when(
                has_valid_timestamp, unpack_timestamp("run_date", "run_time")
            ),
            "duration_seconds": when(
                col("run_duration") >= 0, unpack_seconds("run_duration")
            ),
        }
    )


def _filter_by_status(df: DataFrame, statuses: tuple[int, ...]) -> DataFrame:
    return df.where(col("run_status").isin(*statuses)) if statuses else df


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must meet, keyed by rejection reason. Nulls always fail."""
    return {
        "bad_date": is_valid_date("run_date"),
        "bad_time": is_valid_time("run_time"),
        "negative_duration": col("run_duration") >= 0,
    }
