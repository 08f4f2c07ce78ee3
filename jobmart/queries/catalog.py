"""Registry of named queries and their reference SQL implementations."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from jobmart.queries import (
    coverage,
    durations,
    failures,
    forecasts,
    graphs,
    history,
    load,
    log,
    models,
    snapshots,
    streams,
)

TOPIC_MODULES = (
    log,
    history,
    coverage,
    forecasts,
    snapshots,
    durations,
    failures,
    load,
    graphs,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in TOPIC_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each file in `sql`, keyed by name. Some define CTEs shared by several queries."""
    sql_files = (entry for entry in files(__package__).joinpath("sql").iterdir())
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def build_standalone_sql(statement: str) -> str:
    """Prepend a DuckDB statement's dependencies as CTEs, so it reads only the extracts."""
    definitions = load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in definitions and name not in ctes:
                add_dependencies(definitions[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{definitions[name]})"

    add_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
