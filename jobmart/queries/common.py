"""Default dates and shared setup helpers for the named queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from jobmart.parallel import run_in_parallel
from jobmart.plans.history import History
from jobmart.sources.extracts import Extracts, read_sources
from jobmart.sources.mart import Mart, ensure_mart
from jobmart.sources.scratch import scratch_folder

# The log spans LOG_START to CLOCK, the timestamp of the last extract.
LOG_START = datetime(2024, 1, 1)
CLOCK = datetime(2024, 4, 30, 5, 0, 20)
# Calendars are expanded from the start of CLOCK's month to the end of the week after CLOCK.
MONTH_START = date(2024, 4, 1)
NEXT_WEEK_START = date(2024, 5, 1)
NEXT_WEEK_END = date(2024, 5, 7)

# A directory of Parquet extracts, or a `History` instance such as a mart's `StoredHistory`.
Source = str | History


def open_history(spark: SparkSession, source: Source, numbered: bool = True) -> History:
    """Build a `History` from an extracts directory, or return `source` if it already is one."""
    if isinstance(source, History):
        return source
    return History(open_extracts(spark, source), numbered)


def open_extracts(
    spark: SparkSession, source: Source, verify: bool = False
) -> Extracts:
    """Read the extracts from a directory, or return those of the given `History`."""
    if isinstance(source, History):
        return source.extracts
    return read_sources(spark, source, verify=verify)


def create_temp_mart(spark: SparkSession) -> Mart:
    """Create an empty mart scoped to the lifetime of the Spark application."""
    return ensure_mart(spark, scratch_folder(spark, "mart"))


def create_mart_with_baselines(spark: SparkSession, history: History) -> Mart:
    """Create a temporary mart with the baselines that refreshes need, computed from the full log."""
    mart, (step_baselines, job_baselines) = run_in_parallel(
        spark, lambda: create_temp_mart(spark), history.both_baselines
    )
    run_in_parallel(
        spark,
        lambda: mart.step_baselines.replace(step_baselines),
        lambda: mart.job_baselines.replace(job_baselines),
    )
    return mart
