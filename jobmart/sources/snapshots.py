"""The snapshots table: one catalog partition per refresh, written once and dropped as a unit."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from jobmart.operators.constraints import enforce_constraints
from jobmart.parallel import run_in_parallel
from jobmart.sources import files
from jobmart.sources.frames import create_literal_df
from jobmart.sources.layouts import SNAPSHOTS

_PARTITIONS_PER_STATEMENT = 500


def read_snapshot(
    spark: SparkSession, location: str, refresh_key: int | None
) -> DataFrame:
    """Read one snapshot directly from its partition path; return no rows if it doesn't exist."""
    path = f"{location}/{SNAPSHOTS.name}/RefreshKey={refresh_key}"
    if not files.exists(spark.sparkContext, path):
        return create_literal_df(spark, [], SNAPSHOTS.schema)
    return (
        spark.read.schema(SNAPSHOTS.schema)
        .parquet(path)
        .withColumn("RefreshKey", lit(refresh_key))
    )


class SnapshotTable:
    """The snapshots table, partitioned by `RefreshKey`.

    Unlike `Table`, it needs no staging copy: readers ignore a snapshot until its key is logged.
    """

    layout = SNAPSHOTS

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.sql_name = f"{database}.{SNAPSHOTS.name}"
        self._folder = f"{location}/{SNAPSHOTS.name}"

    def install(self) -> None:
        """Register the table in the catalog if absent, and recover any existing partitions."""
        files.make_folder(self.spark.sparkContext, self._folder)
        # Omit the location to create a managed table, so that dropping a partition deletes its data.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({SNAPSHOTS.schema}) "
            "USING parquet PARTITIONED BY (RefreshKey)"
        )
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET LOCATION {{folder}}", folder=self._folder
        )
        self.spark.catalog.recoverPartitions(self.sql_name)

    def read(self) -> DataFrame:
        """Return all stored snapshots, including unpublished ones."""
        return self.spark.table(self.sql_name).select(SNAPSHOTS.columns)

    def keys(self) -> DataFrame:
        """Return the `RefreshKey` of each stored snapshot, using only catalog metadata."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.sql_name}")
        refresh_key = substring_index("partition", "=", -1).cast("int")
        return partitions.select(refresh_key.alias("RefreshKey"))

    def append(self, df: DataFrame) -> None:
        """Validate and append snapshots. A retry overwrites only its own partitions.

        `df` is evaluated several times, so it should be materialized.
        """
        df = df.select(SNAPSHOTS.columns)
        refresh_keys, _ = run_in_parallel(
            self.spark,
            df.select("RefreshKey").distinct().collect,
            lambda: enforce_constraints(
                df, SNAPSHOTS.key, SNAPSHOTS.required, SNAPSHOTS.name
            ),
        )
        writer = df.hint("rebalance", "RefreshKey").write.partitionBy("RefreshKey")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, mode="overwrite"
        )
        for batch in batched(refresh_keys, _PARTITIONS_PER_STATEMENT):
            partitions = " ".join(
                f"PARTITION (RefreshKey = {row.RefreshKey})" for row in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {partitions}"
            )

    def drop(self, refresh_keys: DataFrame) -> None:
        """Drop the partitions with these `RefreshKey` values, without reading their data."""
        for batch in batched(refresh_keys.toLocalIterator(), _PARTITIONS_PER_STATEMENT):
            partitions = ", ".join(
                f"PARTITION (RefreshKey = {row.RefreshKey})" for row in batch
            )
            self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {partitions}")
