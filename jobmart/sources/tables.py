"""Parquet tables updated with the write-audit-publish pattern.

A plain overwrite deletes a table's data before the new rows exist. To avoid that, each table has
two directories, blue and green: new rows are staged and validated in the inactive one, and only
then does a state file mark it as live. Readers see a complete table even if a write is interrupted.
A table supports only one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from jobmart.functions.times import week_start
from jobmart.operators.constraints import enforce_constraints
from jobmart.parallel import run_in_parallel
from jobmart.sources import files
from jobmart.sources.extracts import SchemaMismatch, check_columns
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import Layout
from jobmart.sources.scratch import materialize, tidy

# Every append creates small files. After this many, the next one compacts the affected data.
_APPENDS_PER_COMPACTION = 200


def collect_distinct_weeks(
    rows: DataFrame, time_col: Column | str = "week"
) -> list[str]:
    """Return the distinct week start dates (Mondays) of `time_col` as sorted strings."""
    week_starts = rows.select(week_start(time_col).alias("week")).distinct()
    return sorted(
        row[0] for row in week_starts.selectExpr("CAST(week AS STRING)").collect()
    )


def week_partition_filter(weeks: Sequence[str]) -> Column:
    """Return a predicate that prunes `Table.scan` to the given week partitions."""
    return col("week").cast("string").isin(list(weeks))


class Table:
    """A Parquet table defined by a layout and stored in `<location>/<layout.name>`."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._folder = f"{location}/{layout.name}"
        self._record = files.JsonRecord(
            spark.sparkContext, f"{self._folder}/state.json"
        )
        self._schema = layout.schema + (", week date" if layout.weekly_by else "")

    def read(self) -> DataFrame:
        """Read the table; return an empty DataFrame with the declared schema if never written."""
        return self.scan().drop("week")

    def scan(self) -> DataFrame:
        """Read the table, including the `week` partition column if it is partitioned."""
        state = self._record.read()
        if not state:
            return create_literal_df(self.spark, [], self._schema)
        live_dir, staging_dir = self._copies(state)
        if state["merging"]:
            return (
                self._load(live_dir)
                .where(~week_partition_filter(state["merging"]))
                .union(self._load(staging_dir))
            )
        return self._load(live_dir)

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with zero rows."""
        return bool(self._record.read())

    def read_verified(self) -> DataFrame:
        """Like `read`, but raise `SchemaMismatch` if the table or a declared column is missing."""
        if not self.exists():
            raise SchemaMismatch(f"there is no table at {self._folder}")
        rows = self.read()
        for file in rows.inputFiles()[:1]:
            check_columns(
                self._folder, self.layout, self.spark.read.parquet(unquote(file))
            )
        return rows

    def note(self) -> Any:
        """Return the metadata passed as `note` to the last `replace`, if any."""
        return self._record.read().get("note")

    def replace(self, rows: DataFrame, note: Any = None) -> None:
        """Atomically overwrite the table and save `note` as its JSON-serializable metadata.

        The rows are not repartitioned, so each task writes one file per week in its data.
        """
        _, staging_dir = self._copies(self._settled())
        self._stage(self._shaped(rows), staging_dir)
        self._record.update(
            live=staging_dir.rpartition("/")[2], merging=[], appends=0, note=note
        )
        self._changed()

    def replace_weeks(
        self, weeks: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the given week partitions with `transform` applied to their rows."""
        state = self._settled()
        rows = transform(self.scan().where(week_partition_filter(weeks)))
        if not state:
            self.replace(rows)
        elif weeks:
            self._stage(self._gathered(self._shaped(rows)), self._copies(state)[1])
            self._record.update(merging=list(weeks), appends=0)
            self._settled()

    @tidy
    def add_new(self, rows: DataFrame) -> None:
        """Insert only the rows whose key doesn't exist yet, which makes the call idempotent.

        In a partitioned table, rows with the same key must belong to the same week.
        """
        if not self._record.read():
            self.replace(rows)
            return
        rows = materialize(self._shaped(rows))
        weeks, _ = run_in_parallel(
            self.spark, lambda: self._weeks(rows), lambda: self._audit(rows)
        )

        def filter_new_rows(existing: DataFrame) -> DataFrame:
            return rows.join(existing, list(self.layout.key), "left_anti")

        state = self._settled()
        if state["appends"] >= _APPENDS_PER_COMPACTION:
            self._rewrite(
                weeks, lambda existing: existing.unionByName(filter_new_rows(existing))
            )
            return
        existing = (
            self.scan()
            if weeks is None
            else self.scan().where(week_partition_filter(weeks))
        )
        writer = self._writer(self._gathered(filter_new_rows(existing)))
        # With the default attempt ID, this would also commit task output left by a crashed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(30)
        )
        writer.parquet(self._copies(state)[0], mode="append")
        self._record.update(appends=state["appends"] + 1)
        self._changed()

    @tidy
    def merge(self, rows: DataFrame, stale: DataFrame | None = None) -> None:
        """Delete the existing rows in `stale`, then upsert `rows` by key."""
        if not self._record.read():
            self.replace(rows)
            return
        rows = materialize(self._shaped(rows))
        affected_rows = (
            rows if stale is None else rows.union(materialize(self._shaped(stale)))
        )

        def apply_merge(existing: DataFrame) -> DataFrame:
            return rows.unionByName(
                existing.join(affected_rows, list(self.layout.key), "left_anti")
            )

        self._rewrite(self._weeks(affected_rows), apply_merge)

    def _weeks(self, rows: DataFrame) -> list[str] | None:
        return collect_distinct_weeks(rows) if self.layout.weekly_by else None

    def _rewrite(
        self, weeks: list[str] | None, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if weeks is None:
            self.replace(transform(self.scan()).hint("rebalance"), self.note())
        else:
            self.replace_weeks(weeks, transform)

    def _settled(self) -> dict[str, Any]:
        """Publish any pending week partitions, even from an interrupted merge; return the state."""
        state = self._record.read()
        if not state.get("merging"):
            return state
        live_dir, staging_dir = self._copies(state)
        writer = self._load(staging_dir).write.partitionBy("week")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            live_dir, mode="overwrite"
        )
        empty_df = create_literal_df(self.spark, [], self.layout.schema)
        for week in state["merging"]:
            if not files.exists(self.spark.sparkContext, f"{staging_dir}/week={week}"):
                empty_df.write.parquet(f"{live_dir}/week={week}", mode="overwrite")
        self._record.update(merging=[])
        self._changed()
        return self._record.read()

    def _copies(self, state: dict[str, Any]) -> tuple[str, str]:
        """Return the live and staging directories, in that order."""
        blue = f"{self._folder}/blue"
        green = f"{self._folder}/green"
        return (green, blue) if state.get("live") == "green" else (blue, green)

    def _shaped(self, rows: DataFrame) -> DataFrame:
        columns = [
            f"CAST(`{name}` AS {dtype}) `{name}`"
            for name, dtype in self.layout.types.items()
        ]
        if self.layout.weekly_by:
            rows = rows.withColumn("week", week_start(self.layout.weekly_by))
            columns.append("week")
        return rows.selectExpr(*columns)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return rows.hint("rebalance", "week") if self.layout.weekly_by else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.layout.weekly_by:
            return rows.write
        # Clustering rows by job improves compression, both on disk and in downstream shuffles.
        sort_cols = dict.fromkeys(
            ["week", *({"job_id"} & set(rows.columns)), *self.layout.key]
        )
        writer = rows.sortWithinPartitions(*sort_cols).write.partitionBy("week")
        return writer.options(partitionOverwriteMode="static", compression="zstd")

    def _stage(self, rows: DataFrame, folder: str) -> None:
        self._writer(rows).parquet(folder, mode="overwrite")
        self._audit(self._load(folder))

    def _audit(self, rows: DataFrame) -> None:
        if self.layout.key:
            enforce_constraints(
                rows, self.layout.key, self.layout.required, self.layout.name
            )

    def _load(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(folder)

    def _changed(self) -> None:
        """Hook called after each change to the live directory."""


class CatalogTable(Table):
    """A table that is also exposed to SQL clients as `<database>.<layout.name>`."""

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout, database: str
    ):
        super().__init__(spark, location, layout)
        self.sql_name = f"{database}.{layout.name}"

    def install(self) -> None:
        """Register the table in the catalog if absent, and point it at any existing data."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.layout.schema}) "
            "USING parquet OPTIONS (recursiveFileLookup true)"
        )
        if self._record.read():
            self._changed()

    def _changed(self) -> None:
        live_dir, _ = self._copies(self._record.read())
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET LOCATION {{live}}", live=live_dir
        )
