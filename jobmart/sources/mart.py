"""The mart: nine tables and two dashboard views in one database, plus the jobs' internal tables."""

from __future__ import annotations

import hashlib
import re
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import baselines, dashboard
from jobmart.sources import files, layouts
from jobmart.sources.layouts import Layout
from jobmart.sources.snapshots import SnapshotTable
from jobmart.sources.tables import CatalogTable, Table

_VIEWS = {
    "current_active_jobs": dashboard.CURRENT_ACTIVE_JOBS_SQL,
    "last_refresh": dashboard.LAST_REFRESH_SQL,
}


class Mart:
    """The tables stored under one location. Use `ensure_mart` to get an instance.

    All persistent state is stored in that location, so the mart survives the loss of the catalog.
    """

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location
        self.database = database

        self.job_dim = self._public(layouts.JOB_DIM)
        self.job_runs = self._public(layouts.JOB_RUNS)
        self.step_runs = self._public(layouts.STEP_RUNS)
        self.complete_runs = self._public(layouts.COMPLETE_RUNS)
        self.step_baselines = self._public(layouts.STEP_BASELINES)
        self.job_baselines = self._public(layouts.JOB_BASELINES)
        self.snapshots = SnapshotTable(spark, location, database)
        self.refresh_log = self._public(layouts.REFRESH_LOG)
        self.excluded_jobs = self._public(layouts.EXCLUDED_JOBS)

        self.history_log = self.table(layouts.HISTORY_LOG)
        self.history_archive = self.table(layouts.HISTORY_ARCHIVE)
        self.quarantine = self.table(layouts.QUARANTINE)
        self.refresh_keys = self.table(layouts.REFRESH_KEYS)
        self._held_profiles = self.table(layouts.JOB_PROFILES)

    @property
    def history_tables(self) -> tuple[CatalogTable, ...]:
        """The six history tables, in dependency order."""
        return (
            self.job_dim,
            self.job_runs,
            self.step_runs,
            self.complete_runs,
            self.step_baselines,
            self.job_baselines,
        )

    @property
    def public_tables(self) -> tuple[CatalogTable | SnapshotTable, ...]:
        """The nine tables registered in the database."""
        return (
            *self.history_tables,
            self.snapshots,
            self.refresh_log,
            self.excluded_jobs,
        )

    def table(self, layout: Layout) -> Table:
        """Return an internal table, stored with the mart but not registered in its database."""
        return Table(self.spark, self.location, layout)

    def record(self, name: str) -> files.JsonRecord:
        """Return the JSON state file in which a job persists its progress."""
        return files.JsonRecord(self.spark.sparkContext, f"{self.location}/{name}.json")

    def fill_by(self, load_mode: Literal["rebuilds", "merges"]) -> None:
        """Set the history tables' load mode on first use, and reject the other mode afterwards.

        Merges depend on a stored log and aggregates that rebuilds neither store nor update.
        """
        state_file = self.record("mart")
        stored_mode = state_file.read().get("filled_by")
        if stored_mode is None:
            state_file.update(filled_by=load_mode)
        elif stored_mode != load_mode:
            raise ValueError(
                f"the mart at {self.location} is filled by {stored_mode}, not {load_mode}"
            )

    def profiles(self) -> DataFrame:
        """Return both baseline tables combined into one row per job, always from the same load."""
        if self.record("baselines").read().get("held"):
            return self._held_profiles.read()
        return baselines.profiles_from_baselines(
            self.step_baselines.read(), self.job_baselines.read()
        )

    def hold_baselines(self) -> None:
        """Freeze `profiles`, even across restarts, while both baseline tables are replaced."""
        self._held_profiles.replace(self.profiles())
        self.record("baselines").update(held=True)

    def release_baselines(self) -> None:
        """Unfreeze `profiles` so that it reads from the baseline tables again."""
        self.record("baselines").update(held=False)

    def view(self, name: str) -> DataFrame:
        """Return a dashboard view: 'current_active_jobs' or 'last_refresh'."""
        return self.spark.table(f"{self.database}.{name}")

    def _public(self, layout: Layout) -> CatalogTable:
        return CatalogTable(self.spark, self.location, layout, self.database)


def ensure_mart(
    spark: SparkSession, location: str, database: str | None = None
) -> Mart:
    """Open the mart at a location, creating its database, tables and views if they don't exist.

    Existing data is never modified. The default database name is derived from the location.
    """
    location = files.qualify_path(spark.sparkContext, location)
    database = (
        database or f"jobmart_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    )
    _ensure_database(spark, database, location)
    mart = Mart(spark, location, database)
    for table in mart.public_tables:
        table.install()
    register_views(mart)
    return mart


def register_views(mart: Mart) -> None:
    """Register the dashboard queries as SQL views that resolve the latest refresh at query time."""
    table_names = {table.layout.name: table.sql_name for table in mart.public_tables}
    for name, query in _VIEWS.items():
        view_name = f"{mart.database}.{name}"
        mart.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS {query.format(**table_names)}"
        )


def _ensure_database(spark: SparkSession, database: str, location: str) -> None:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"{database!r} is not a plain database name")
    comment = f"Job history mart at {location}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {{comment}} LOCATION {{folder}}",
        comment=comment,
        folder=f"{location}/catalog",
    )
    if spark.catalog.getDatabase(database).description != comment:
        raise ValueError(
            f"database {database} exists and is not the mart at {location}"
        )
