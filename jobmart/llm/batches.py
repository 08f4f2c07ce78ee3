"""Helpers for running NumPy and Arrow code over a DataFrame in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

Columns = Mapping[str, Any]


def select_id_and_text(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def quoted_columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so dots and backticks in names are treated literally."""
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batches that each hold about `batch_bytes` of data in `size_col`."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size_col, batch_bytes):
            yield from to_arrow_table(func(batch), output_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group of rows. The caller must ensure that each group fits in memory."""
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: to_arrow_table(func(group), output_schema), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that exceed `batch_bytes` by at most their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[size_col]).to_numpy()
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // batch_bytes)
        ):
            yield batch.slice(start, end - start)
        # Workers are reused and would otherwise retain the peak memory of every operator they ran.
        pa.default_memory_pool().release_unused()


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build a table with exactly the given schema from lists, NumPy arrays or Arrow arrays."""
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once. The input must be sorted."""
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = values[1:] == values[:-1]
    is_duplicate[:-1] |= is_duplicate[1:]
    return is_duplicate


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
