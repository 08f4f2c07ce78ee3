"""Read the nine scheduler extracts and the deadline list using their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobmart.sources import files
from jobmart.sources.layouts import INPUTS, Layout

_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # An explicit null marker preserves quoted empty strings; unquoted empty fields stay null.
        "nullValue": r"\N",
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)
_TYPED_FORMATS = ("parquet", "orc")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""


class Extracts:
    """Expose the extracts as lazily loaded attributes, with job IDs normalised to upper case.

    `open_table` maps an extract's name to a DataFrame from any source, such as files, a catalog
    (`Extracts(spark.table)`) or JDBC. Its columns and types are validated. If `conformed` is set,
    DataFrames are used unchanged, which allows predicate pushdown on `job_id`.
    """

    job_history: DataFrame
    jobs: DataFrame
    job_steps: DataFrame
    job_schedules: DataFrame
    job_activity: DataFrame
    sessions: DataFrame
    excluded_jobs: DataFrame
    polls: DataFrame
    services: DataFrame
    job_deadlines: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame], conformed: bool = False):
        self._open_table = open_table
        self._conformed = conformed

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        df = self._open_table(name)
        if not self._conformed:
            df = conform_to_schema(name, df)
        setattr(self, name, df)
        return df

    def check(self, *names: str) -> None:
        """Open the named extracts eagerly to fail fast before anything is written."""
        for name in names:
            getattr(self, name)

    def replacing(self, **overrides: DataFrame) -> Extracts:
        """Return a copy with the named extracts replaced by the given DataFrames."""

        def open_table(name: str) -> DataFrame:
            return (
                conform_to_schema(name, overrides[name])
                if name in overrides
                else getattr(self, name)
            )

        return Extracts(open_table, conformed=True)


def read_sources(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    verify: bool = True,
) -> Extracts:
    """Read the extracts at `<location>/<name>.<format>`, each a file or a directory of files.

    With an explicit schema, a type mismatch fails the read but a missing column reads as nulls.
    The file schema is therefore validated first, at the cost of a small Spark job per extract.
    Callers that do not modify stored tables can disable `verify`.
    """

    def open_table(name: str) -> DataFrame:
        path = f"{_escape_glob(location)}/{name}.{file_format}"
        reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
        if verify and file_format in _TYPED_FORMATS:
            try:
                check_columns(name, INPUTS[name], reader.load(path))
            except AnalysisException as error:
                # An empty directory has no schema to validate and is not an error.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return reader.schema(INPUTS[name].schema).load(path)

    return Extracts(open_table)


def stream_source(
    spark: SparkSession,
    location: str,
    name: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an extract's files oldest first, by default all available files in one micro-batch."""
    if not files.exists(spark.sparkContext, f"{location}/{name}.{file_format}"):
        raise FileNotFoundError(f"there is no {name}.{file_format} in {location}")
    reader = spark.readStream.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = f"{_escape_glob(location)}/{{{name}.{file_format}}}"
    return conform_to_schema(name, reader.schema(INPUTS[name].schema).load(pattern))


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate and select an extract's declared columns in order, upper-casing `job_id`."""
    check_columns(name, INPUTS[name], df)
    columns = INPUTS[name].columns
    return df.selectExpr(
        *("upper(job_id) AS job_id" if c == "job_id" else c for c in columns)
    )


def check_columns(name: str, layout: Layout, df: DataFrame) -> None:
    """Raise `SchemaMismatch` listing any declared columns that are missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in layout.types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: " + "; ".join(mismatches))


def _escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
