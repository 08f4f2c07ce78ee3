"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, partial, wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from jobmart.parallel import run_in_parallel
from jobmart.sources.files import TempFolder

P = ParamSpec("P")
R = TypeVar("R")

# DataFrames returned by `materialize`, tracked to avoid writing them again.
_materialized: WeakSet[DataFrame] = WeakSet()
# Paths written by `materialize` since the innermost `@tidy` function was entered.
_written_paths: ContextVar[list[tuple[TempFolder, str]] | None] = ContextVar(
    "written", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, removed when the application ends."""
    return (
        f"{_get_application_folder(spark.sparkContext).location}/{prefix}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, lets several consumers reuse the result, and gives the planner
    accurate size statistics for choosing join strategies.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    name = f"rows-{uuid4().hex}"
    folder = _get_application_folder(spark.sparkContext)
    if (paths := _written_paths.get()) is not None:
        paths.append((folder, name))
    rows.write.parquet(f"{folder.location}/{name}")
    materialized_df = spark.read.schema(rows.schema).parquet(
        f"{folder.location}/{name}"
    )
    _materialized.add(materialized_df)
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def tidy(function: Callable[P, R]) -> Callable[P, R]:
    """Delete a function's materialized data on exit, except files that its result reads directly.

    Without this cleanup, a stream or a loop would grow shared storage for as long as it runs.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        paths = []
        referenced_names = []
        outer_paths = _written_paths.get()
        token = _written_paths.set(paths)
        try:
            result = function(*args, **kwargs)
            if isinstance(result, DataFrame):
                referenced_names = [file.split("/")[-2] for file in result.inputFiles()]
            return result
        finally:
            _written_paths.reset(token)
            for folder, name in paths:
                if name not in referenced_names:
                    folder.remove(name)
                elif outer_paths is not None:
                    outer_paths.append((folder, name))

    return wrapper


@cache
def _get_application_folder(context: SparkContext) -> TempFolder:
    shared_dir = (
        context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return TempFolder(context, shared_dir)
