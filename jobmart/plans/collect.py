"""Ingest the scheduler's tables into landing tables, which retain history it later purges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import FractionalType

from jobmart.functions.times import timestamp_lit
from jobmart.operators.log import deduplicate_repeated_ids
from jobmart.parallel import run_in_parallel
from jobmart.sources.extracts import SchemaMismatch, conform_to_schema
from jobmart.sources.layouts import INPUTS, Layout
from jobmart.sources.scratch import materialize, tidy
from jobmart.sources.tables import Table

_LOG_LAYOUT = INPUTS["job_history"]
_KEYED_LOG_LAYOUT = replace(
    _LOG_LAYOUT, key=("instance_id",), nullable=tuple(_LOG_LAYOUT.columns[1:])
)


@tidy
def collect_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    clock: datetime | None = None,
) -> None:
    """Write `tables`, keyed by extract name, under `target` for `read_landed_sources` to read.

    Sources may come from JDBC or elsewhere, with any types whose values cast to the declared ones.
    The log is insert-only: new rows are added with `clock` as `loaded_at`. Every other table is
    overwritten. Each source is read once, and all are validated before the first write.
    """
    if unknown_tables := tables.keys() - INPUTS.keys():
        raise SchemaMismatch(
            f"no extract is called {', '.join(sorted(unknown_tables))}"
        )
    loaded_at = timestamp_lit(clock or datetime.now())

    def read_source(name: str) -> DataFrame:
        return _cast_to_schema(
            INPUTS[name], tables[name].withColumn("loaded_at", loaded_at)
        )

    def write_table(name: str, df: DataFrame) -> None:
        if name == _LOG_LAYOUT.name:
            Table(spark, target, _KEYED_LOG_LAYOUT).add_new(
                deduplicate_repeated_ids(df)
            )
        else:
            Table(spark, target, INPUTS[name]).replace(df.distinct())

    if tables:
        validated_tables = run_in_parallel(
            spark, *(partial(read_source, name) for name in tables)
        )
        run_in_parallel(
            spark,
            *(partial(write_table, *args) for args in zip(tables, validated_tables)),
        )


def _cast_to_schema(layout: Layout, df: DataFrame) -> DataFrame:
    """Cast the declared columns. Raise `SchemaMismatch` on a missing column or a lossy cast."""
    source_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in layout.columns if name not in source_columns
    ]:
        raise SchemaMismatch(f"{layout.name} lacks {', '.join(missing_columns)}")
    df = materialize(df.select(layout.columns).toDF(*layout.columns))
    cast_columns = {
        name: col(name).try_cast(data_type) for name, data_type in layout.types.items()
    }

    invalid_value_exprs = []
    for name, cast_value in cast_columns.items():
        is_lossy = isnotnull(name) & cast_value.isNull()
        if isinstance(df.schema[name].dataType, FractionalType):
            is_lossy |= cast_value != col(name)
        invalid_value_exprs.append(
            F.max(when(is_lossy, col(name).cast("string"))).alias(name)
        )
    for name, invalid_value in df.agg(*invalid_value_exprs).first().asDict().items():
        if invalid_value is not None:
            raise SchemaMismatch(
                f"{layout.name}: {name} holds {invalid_value}, no {layout.types[name]}"
            )
    return conform_to_schema(layout.name, df.withColumns(cast_columns))
