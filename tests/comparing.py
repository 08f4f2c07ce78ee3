"""Helpers for comparing Spark and DuckDB results over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.queries.catalog import build_standalone_sql


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the extracts in `source_dir`."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def expected_rows(source_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the extracts in `source_dir`."""
    return run_sql(source_dir, build_standalone_sql(f"SELECT * FROM {name}"))


def assert_df_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert actual.num_rows == expected.num_rows, _format_diff(actual, expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-8, atol=1e-10
            )
        else:
            assert actual_col.equals(expected_col), _format_diff(actual, expected)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) from a small DataFrame as sorted tuples, nulls first."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _format_diff(actual: pa.Table, expected: pa.Table) -> str:
    actual_set, expected_set = (
        {tuple(row.values()) for row in t.to_pylist()} for t in (actual, expected)
    )
    return (
        f"{actual.num_rows} rows for {expected.num_rows} expected; "
        f"unexpected: {list(actual_set - expected_set)[:3]}; missing: {list(expected_set - actual_set)[:3]}"
    )
