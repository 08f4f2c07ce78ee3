"""Shared test data: a 20-row history log and an activity table, small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

from tests.builders import make_job_definitions, make_log_row, with_ids

AS_OF_TIME = datetime(2020, 9, 29, 12, 0, 20)


def at(hour: int, minute: int) -> datetime:
    return datetime(2020, 9, 29, hour, minute)


def make_activity_row(
    job: str, start: datetime | None, step: int | None = None, **overrides
) -> dict:
    row = dict(
        session_id=2, job_id=job, start_execution_date=start, last_executed_step_id=step
    )
    return row | overrides


JOB_HISTORY = with_ids(
    [
        # A run in which every step succeeds.
        make_log_row("A", 1, "2020-09-28 08:00:00", 120),
        make_log_row("A", 2, "2020-09-28 08:02:00", 300),
        make_log_row("A", 3, "2020-09-28 08:07:00", 60),
        make_log_row("A", 0, "2020-09-28 08:00:00", 480),
        # A successful step in a failed run.
        make_log_row("A", 1, "2020-09-28 09:00:00", 60),
        make_log_row("A", 2, "2020-09-28 09:01:00", 30, status=0),
        make_log_row("A", 0, "2020-09-28 09:00:00", 90, status=0),
        # A restart at step 2.
        make_log_row("A", 2, "2020-09-28 09:30:00", 240),
        make_log_row("A", 3, "2020-09-28 09:34:00", 120),
        make_log_row("A", 0, "2020-09-28 09:30:00", 360),
        # Step 2 runs twice.
        make_log_row("A", 1, "2020-09-28 10:00:00", 61),
        make_log_row("a", 2, "2020-09-28 10:01:01", 180),
        make_log_row("A", 2, "2020-09-28 10:04:01", 182),
        make_log_row("A", 3, "2020-09-28 10:07:03", 120),
        make_log_row("A", 0, "2020-09-28 10:00:00", 543, retries_attempted=1),
        # A one-hour run spanning midnight, and a run that starts exactly when it ends.
        make_log_row("B", 1, "2020-09-28 23:30:00", 3600),
        make_log_row("B", 0, "2020-09-28 23:30:00", 3600),
        make_log_row("B", 1, "2020-09-29 00:30:00", 301),
        make_log_row("B", 0, "2020-09-29 00:30:00", 301),
        # A job without steps.
        make_log_row("D", 0, "2020-09-28 07:00:00", 10),
    ]
)
TABLES = make_job_definitions(A=3, B=1, C=2, D=0, E=1, F=0, G=0) | dict(
    job_history=JOB_HISTORY,
    job_activity=[
        make_activity_row("A", at(11, 57), step=1),
        make_activity_row("B", at(11, 59)),
        make_activity_row("C", at(12, 0)),
        make_activity_row("D", at(11, 0)),
        make_activity_row("E", at(12, 0)),
        make_activity_row("F", None),
        make_activity_row("G", at(10, 0), step=1, stop_execution_date=at(10, 5)),
        make_activity_row("A", at(6, 0), step=2, session_id=1),
    ],
    sessions=[dict(session_id=n, agent_start_date=at(n * 4, 0)) for n in (1, 2)],
    excluded_jobs=[dict(job_id="e")],
)
EXPECTED_ESTIMATES = [
    ("A", 200, 2, 310, at(12, 6)),
    ("B", 80, 2, 1400, at(12, 24)),
    ("C", 20, None, None, None),
    ("D", 3620, None, None, None),
]
