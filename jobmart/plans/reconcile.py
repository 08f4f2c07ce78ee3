"""Compare the history tables of two marts row by row, without modifying either."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    upper,
    when,
)

from jobmart.sources.layouts import HISTORY_TABLES, Layout
from jobmart.sources.tables import Table


def reconcile_marts(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Run `diff_tables` on all six tables. Raise `SchemaMismatch` for a missing table or column."""

    def compare_table(layout: Layout) -> DataFrame:
        dfs = (
            Table(spark, location, layout).read_verified() for location in (left, right)
        )
        return diff_tables(layout, *dfs)

    return reduce(DataFrame.union, map(compare_table, HISTORY_TABLES))


def diff_tables(layout: Layout, left: DataFrame, right: DataFrame) -> DataFrame:
    """Count left-only, right-only, changed and equal rows per job, and list the changed columns."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        df = df.withColumn("job_id", upper("job_id"))
        return df.select(*layout.key, struct(lit(True), *value_columns).alias(name))

    value_columns = sorted(set(layout.columns) - set(layout.key))
    left_row = col("ours")
    right_row = col("theirs")
    matched = left_row.isNotNull() & right_row.isNotNull()
    column_diffs = {
        name: matched & ~left_row[name].eqNullSafe(right_row[name])
        for name in value_columns
    }
    changed = reduce(or_, column_diffs.values(), lit(False))
    changed_columns = (
        when(bool_or(condition), name) for name, condition in column_diffs.items()
    )
    return (
        pack_values(left, "ours")
        .join(pack_values(right, "theirs"), list(layout.key), "full")
        .groupBy(lit(layout.name).alias("table_name"), "job_id")
        .agg(
            count_if(right_row.isNull()).alias("only_left"),
            count_if(left_row.isNull()).alias("only_right"),
            count_if(changed).alias("changed_rows"),
            count_if(matched & ~changed).alias("equal_rows"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
    )
