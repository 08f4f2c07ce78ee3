"""Schemas, primary keys and partitioning of the extracts and the mart's tables."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Layout:
    """A table's schema, constraints and partitioning.

    `schema` lists "name type" pairs separated by ", ". Setting `key` enables constraint checks:
    keys must be unique, and only the `nullable` columns may be null. Setting `weekly_by` partitions
    the table by the week of that column, so that an update rewrites only the affected partitions.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    weekly_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ") for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.nullable]


_LOG_ROW_SCHEMA = (
    "instance_id bigint, job_id string, step_id int, step_name string, run_date int, "
    "run_time int, run_duration int, run_status int, retries_attempted int, "
    "sql_message_id int, sql_severity int, message string, loaded_at timestamp_ntz"
)
_ACTIVITY_ROW_SCHEMA = (
    "session_id bigint, job_id string, start_execution_date timestamp_ntz, "
    "stop_execution_date timestamp_ntz, last_executed_step_id int, "
    "last_executed_step_date timestamp_ntz"
)
_EXECUTION_SCHEMA = (
    "start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds int, run_status int, "
    "retries_attempted int"
)

EXTRACTS = {
    layout.name: layout
    for layout in (
        Layout("job_history", _LOG_ROW_SCHEMA),
        Layout(
            "jobs",
            "job_id string, name string, enabled int, description string, category_name string, "
            "owner_login_name string, start_step_id int, date_created timestamp_ntz, "
            "date_modified timestamp_ntz",
        ),
        Layout(
            "job_steps",
            "job_id string, step_id int, step_name string, subsystem string, command string, "
            "database_name string, on_success_action int, on_success_step_id int, "
            "on_fail_action int, on_fail_step_id int, retry_attempts int, retry_interval int",
        ),
        Layout(
            "job_schedules",
            "schedule_id bigint, job_id string, enabled int, freq_type int, freq_interval int, "
            "freq_subday_type int, freq_subday_interval int, freq_recurrence_factor int, "
            "active_start_date int, active_end_date int, active_start_time int, "
            "active_end_time int",
        ),
        Layout("job_activity", _ACTIVITY_ROW_SCHEMA),
        Layout("sessions", "session_id bigint, agent_start_date timestamp_ntz"),
        Layout("excluded_jobs", "job_id string"),
        Layout(
            "polls",
            f"polled_at timestamp_ntz, current_session_id bigint, {_ACTIVITY_ROW_SCHEMA}",
        ),
        Layout("services", "servicename string, status_desc string"),
    )
}
# A manually maintained list, required only by the deadline reports.
JOB_DEADLINES = Layout(
    "job_deadlines", "deadline_id bigint, job_id string, deadline_time int"
)
INPUTS = EXTRACTS | {JOB_DEADLINES.name: JOB_DEADLINES}

JOB_DIM = Layout(
    "job_dim", "job_id string, name string, step_count smallint", key=("job_id",)
)
JOB_RUNS = Layout(
    "job_runs",
    f"job_id string, job_instance bigint, {_EXECUTION_SCHEMA}, step_count smallint",
    key=("job_id", "job_instance"),
    weekly_by="start_time",
)
# A run's rows are partitioned by the week in which the run started; operators pass it as `week`.
STEP_RUNS = Layout(
    "step_runs",
    f"job_id string, job_instance bigint, step_id int, {_EXECUTION_SCHEMA}",
    key=("job_id", "job_instance", "step_id", "start_time"),
    weekly_by="week",
)
COMPLETE_RUNS = Layout(
    "complete_runs",
    "job_id string, job_instance bigint",
    key=("job_id", "job_instance"),
    weekly_by="week",
)
STEP_BASELINES = Layout(
    "step_baselines",
    "job_id string, step_id int, count int, avg_duration_seconds int",
    key=("job_id", "step_id"),
)
JOB_BASELINES = Layout(
    "job_baselines",
    "job_id string, execution_count int, average_duration_seconds int, "
    "average_retries_attempted int",
    key=("job_id",),
)
HISTORY_TABLES = (
    JOB_DIM,
    JOB_RUNS,
    STEP_RUNS,
    COMPLETE_RUNS,
    STEP_BASELINES,
    JOB_BASELINES,
)
SNAPSHOTS = Layout(
    "snapshots",
    "RefreshKey int, job_id string, CurrentDuration int, ExecutionCount int, "
    "AverageDuration int, EstimatedCompletion timestamp_ntz",
    key=("RefreshKey", "job_id"),
    nullable=(
        "CurrentDuration",
        "ExecutionCount",
        "AverageDuration",
        "EstimatedCompletion",
    ),
)
REFRESH_LOG = Layout(
    "refresh_log", "RefreshKey int, RefreshDate timestamp_ntz", key=("RefreshKey",)
)
EXCLUDED_JOBS = Layout("excluded_jobs", "job_id string", key=("job_id",))

QUARANTINE = Layout(
    "history_quarantine",
    f"{_LOG_ROW_SCHEMA}, reason string",
    key=("instance_id",),
    nullable=("message",),
    weekly_by="loaded_at",
)
HISTORY_LOG = Layout(
    "history_log",
    f"instance_id bigint, job_id string, step_id int, step_name string, {_EXECUTION_SCHEMA}, "
    "loaded_at timestamp_ntz",
    key=("instance_id",),
    weekly_by="end_time",
)
HISTORY_ARCHIVE = replace(HISTORY_LOG, name="history_archive")
JOB_PROFILES = Layout(
    "job_profiles",
    "job_id string, execution_count int, average_duration_seconds int, "
    "steps array<struct<step_id:int,avg_duration_seconds:int>>",
    key=("job_id",),
)
REFRESH_KEYS = Layout(
    "refresh_keys",
    "RefreshKey int, polled_at timestamp_ntz",
    key=("RefreshKey",),
    nullable=("polled_at",),
)
