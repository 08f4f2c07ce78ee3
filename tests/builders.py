"""Builders for small test extracts. Rows only need to specify the values relevant to a test."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.layouts import INPUTS, Layout

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DISTANT_PAST = datetime(2019, 1, 1)
_DEFAULTS = {
    "job_history": dict(
        step_name="work", retries_attempted=0, sql_message_id=0, sql_severity=0
    ),
    "jobs": dict(
        enabled=1,
        category_name="Loads",
        start_step_id=1,
        date_created=_DISTANT_PAST,
        date_modified=_DISTANT_PAST,
    ),
    "job_steps": dict(
        step_name="work",
        subsystem="TSQL",
        on_success_action=3,
        on_success_step_id=0,
        on_fail_action=2,
        on_fail_step_id=0,
        retry_attempts=0,
        retry_interval=0,
    ),
    "job_schedules": dict(
        enabled=1,
        freq_type=4,
        freq_interval=1,
        freq_subday_type=1,
        freq_subday_interval=0,
        freq_recurrence_factor=1,
        active_start_date=20190101,
        active_end_date=99991231,
        active_start_time=0,
        active_end_time=235959,
    ),
}


def make_log_row(
    job: str,
    step: int,
    start: datetime | str,
    seconds: int,
    status: int = 1,
    **overrides,
) -> dict:
    """Build a log row. `with_ids` assigns its `instance_id` unless one is provided."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    row = dict(
        job_id=job,
        step_id=step,
        run_date=int(start.strftime("%Y%m%d")),
        run_time=int(start.strftime("%H%M%S")),
        run_duration=seconds // 3600 * 10000 + seconds // 60 % 60 * 100 + seconds % 60,
        run_status=status,
        loaded_at=start + timedelta(seconds=seconds),
    )
    return row | overrides


def make_successful_run(job: str, start: datetime, *step_seconds: int) -> list[dict]:
    """Build the log rows for a run whose steps execute sequentially and all succeed."""
    rows = [
        make_log_row(
            job,
            index + 1,
            start + timedelta(seconds=sum(step_seconds[:index])),
            seconds,
        )
        for index, seconds in enumerate(step_seconds)
    ]
    return [*rows, make_log_row(job, 0, start, sum(step_seconds))]


def with_ids(rows: list[dict], first: int = 1) -> list[dict]:
    return [
        {"instance_id": instance_id} | row
        for instance_id, row in enumerate(rows, first)
    ]


def make_job_definitions(**step_counts: int) -> dict[str, list[dict]]:
    """Build `jobs` and `job_steps` rows from the number of steps per job."""
    return dict(
        jobs=[dict(job_id=job, name=f"Job {job}") for job in step_counts],
        job_steps=[
            dict(job_id=job, step_id=step + 1)
            for job, n in step_counts.items()
            for step in range(n)
        ],
    )


def make_arrow_table(layout: Layout, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in layout.types.items()
    )
    return pa.Table.from_pylist(
        [_DEFAULTS.get(layout.name, {}) | row for row in rows], schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    layout = Layout("frame", schema)
    records = [dict(zip(layout.columns, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(layout, records), schema)


def add_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an extract to simulate an incremental delivery."""
    extract_dir = Path(folder, f"{name}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(extract_dir.iterdir()))
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(INPUTS[name], rows), extract_dir / ".arriving")
    (extract_dir / ".arriving").rename(extract_dir / f"part-{part_number:03}.parquet")


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are written empty."""
    for name in INPUTS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)
