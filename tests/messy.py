"""Generate a small scheduler dataset with frequent edge cases.

All data is synthetic and some values are deliberately corrupted: overlapping, zero-length and
multi-day runs, missing and duplicate rows, mixed-case IDs, and invalid schedules.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.builders import make_successful_run, make_log_row

_JOBS = [f"{n:08X}-AAAA-BBBB-CCCC-DDDDEEEEFFFF" for n in range(10, 26)]
_DEFINED_JOBS = _JOBS[:-2]
_JOB_NAMES = [
    "Log Trim Nightly",
    "LOG TRIM NIGHTLY  ",
    " Baseline Rebuild",
    "Buyer's Desk",
    'Post "final", 100%',
    "Zölle",
    "Склад",
    "在庫",
    "Sync",
    "Copy",
    "Audit",
    "Export",
]
_LAUNCH_COMMAND_TEMPLATES = [
    "EXEC sp_start_job N'{}'",
    "exec [msdb].[dbo].[SP_START_JOB]\r\n\t@JOB_NAME='{} ', @step_name = 'x'",
    "-- sp_start_job @job_name = n'{}'",
    "EXEC sp_start_job @name -- '{}'",
    "sp_start_job'{}'",
]
_MESSAGES = [
    None,
    "",
    "  Lock 12  on\tÄ.B7 \r\nretry 3",
    "lock 9 on Ä.b11",
    "lock 9 on ä.b1",
    "\n7",
]
# Boundary times: the end of a leap day, a daylight saving gap, and the query cutoff dates.
_BUSY_TIMES = [
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 31, 23, 40),
    datetime(2024, 4, 16, 4, 30),
    datetime(2024, 4, 28, 23, 30),
]
_CAPTURES = [
    (datetime(2024, 4, 28, 23, 40, 0, 900000), 5),
    (datetime(2024, 4, 28, 23, 59, 30), 5),
    (datetime(2024, 4, 29, 0, 10, 29, 997000), 5),
    (datetime(2024, 4, 29, 0, 10, 29, 998000), 6),
    (datetime(2024, 4, 29, 1, 0), 8),
    (datetime(2024, 4, 29, 23, 59, 29, 997000), 8),
    (datetime(2024, 4, 29, 23, 59, 30), 8),
]


def generate_messy_extracts(seed: int) -> dict[str, list[dict]]:
    """Generate all source extracts deterministically from the seed."""
    rng = Random(seed)
    step_ids = {
        job_id: rng.choice([[1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [2, 70]])
        for job_id in _JOBS
    }
    start_times = {job_id: _generate_run_starts(rng) for job_id in _JOBS}
    tables = dict(
        jobs=[
            _generate_job(rng, job_id, index)
            for index, job_id in enumerate(_DEFINED_JOBS)
        ],
        job_steps=[
            _generate_step(rng, job_id, step_id)
            for job_id in _JOBS[1:-1]
            for step_id in step_ids[job_id]
        ],
        job_history=_log(rng, start_times, step_ids),
        job_schedules=[
            _generate_schedule(rng, schedule_id) for schedule_id in range(60)
        ],
        job_activity=[
            _generate_activity(rng, job_id, session_id, start_times[job_id])
            for job_id in _JOBS
            for session_id in (2, 4, 8, 9)
        ],
        polls=_generate_polls(rng, start_times),
        excluded_jobs=[dict(job_id=job_id) for job_id in (_JOBS[3], "GONE")],
        sessions=[
            dict(
                session_id=session_id,
                agent_start_date=time + timedelta(minutes=20, microseconds=5),
            )
            for session_id, time in zip((2, 3, 5, 8), _BUSY_TIMES[1:])
        ],
        services=[
            dict(servicename=name, status_desc="Running")
            for name in ("Scheduler A", "SCHEDULER B", " Scheduler C", "Schedule D")
        ],
    )
    for rows in tables.values():
        for row in rows:
            if "job_id" in row and rng.random() < 0.2:
                row["job_id"] = row["job_id"].lower()
    for name in ("job_history", "polls"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)
        rng.shuffle(tables[name])
    deadline_times = [0, 0, 43000, 50020, 120000, 235959, None, -1, 240000, 6000]
    tables["job_deadlines"] = [
        dict(
            deadline_id=n,
            job_id=rng.choice(_JOBS).lower(),
            deadline_time=rng.choice(deadline_times),
        )
        for n in range(40)
    ]
    return tables


def _generate_job(rng: Random, job_id: str, index: int) -> dict:
    return dict(
        job_id=job_id,
        name=_JOB_NAMES[index % len(_JOB_NAMES)],
        enabled=int(rng.random() < 0.85),
        category_name=rng.choice(["Loads", "loads", "*"]),
        start_step_id=rng.choice([1, 1, 1, 2, 9]),
    )


def _generate_step(rng: Random, job_id: str, step_id: int) -> dict:
    job_names = rng.choices([*_JOB_NAMES, "Nobody"], k=rng.choice([0, 1, 1, 2]))
    commands = (
        rng.choice(_LAUNCH_COMMAND_TEMPLATES).format(name.upper().replace("'", "''"))
        for name in job_names
    )
    return dict(
        job_id=job_id,
        step_id=step_id,
        command="\n".join(commands) or rng.choice([None, ""]),
        database_name=rng.choice([None, "ops", "ops", "OPS"]),
        on_success_action=rng.choice([1, 3, 3, 3, 4, 7]),
        on_success_step_id=rng.randrange(5),
        on_fail_action=rng.choice([1, 2, 2, 3, 4, 4]),
        on_fail_step_id=rng.randrange(5),
    )


def _generate_run_starts(rng: Random) -> list[datetime]:
    base_times = _BUSY_TIMES[: rng.choice([2, 4, 5, 5, 5])]
    return sorted(
        t + timedelta(seconds=30 * rng.randrange(120))
        for t in base_times
        for _ in range(6)
    )


def _log(rng: Random, start_times: dict, step_ids: dict) -> list[dict]:
    rows = []
    for job_id in _JOBS[:1] + _JOBS[2:]:
        for start in start_times[job_id]:
            rows += _generate_run(rng, job_id, start, step_ids[job_id])
    for day in range(24):
        seconds = rng.randrange(20, 30) * (200 if day < 12 else 1)
        start = datetime(2024, 1, 5) + timedelta(day)
        rows += make_successful_run(
            _JOBS[2], start, *[seconds] * len(step_ids[_JOBS[2]])
        )
    rows += [row | {"run_duration": 75} for row in rng.sample(rows, 30)]
    for column, invalid_values in dict(
        run_date=(0, 20240230, 20241301, 17521231, 20230229, -20240101),
        run_time=(-1, 60, 6000, 240000),
        run_duration=(-1, -950017353),
    ).items():
        rows += [rng.choice(rows) | {column: value} for value in invalid_values]

    rows.sort(key=lambda row: row["loaded_at"])
    for index, row in enumerate(rows):
        row["instance_id"] = index * 1_000_003
        row["loaded_at"] += timedelta(hours=rng.choice([0] * 12 + [1, 2, 500]))
    return rows


def _generate_run(
    rng: Random, job_id: str, start: datetime, step_ids: list[int]
) -> list[dict]:
    rows, elapsed = [], 0
    executed_step_ids = rng.choice(
        [step_ids] * 7 + [step_ids[1:], step_ids[1:], step_ids * 2, [*step_ids, 9]]
    )
    for step_id in executed_step_ids:
        statuses = rng.choice([[1]] * 14 + [[2, 1], [2, 2, 0], [4, 1], [0], [3]])
        for retry, status in enumerate(statuses):
            seconds = rng.choice([0, 1, 29, 30, 30, 30, 60, 60, 300])
            overrides = dict(
                step_name=rng.choice(["work"] * 8 + ["Work", "work "]),
                retries_attempted=retry,
                sql_message_id=rng.choice([0, 5, 7]),
                message=rng.choice(_MESSAGES),
            )
            step_start = start + timedelta(seconds=elapsed)
            rows.append(
                make_log_row(job_id, step_id, step_start, seconds, status, **overrides)
            )
            elapsed += seconds
    if rng.random() < 0.95:
        elapsed += rng.choice([0] * 60 + [360_000])
        status = rng.choice([1] * 7 + [0, 0, 0, 3, 4])
        rows.append(
            make_log_row(
                job_id, 0, start, elapsed, status, retries_attempted=rng.randrange(3)
            )
        )
    return rows


def _generate_schedule(rng: Random, schedule_id: int) -> dict:
    return dict(
        schedule_id=schedule_id,
        job_id=rng.choice(_JOBS),
        enabled=int(rng.random() < 0.9),
        freq_type=rng.choice([1, 4, 4, 8, 8, 8, 16, 64]),
        freq_interval=rng.choice([0, 1, 1, 3, 16, 31, 127, -2]),
        freq_subday_type=rng.choice([0, 1, 1, 4, 4, 8]),
        freq_subday_interval=rng.choice([0, 15, 20, 20, 2_000_000_000]),
        freq_recurrence_factor=rng.choice([0, 1, 1, 1, 2, 3]),
        active_start_date=rng.choice(
            [20231231, 20240106, 20240229, 20240416, 20240230]
        ),
        active_end_date=rng.choice([99991231] * 6 + [20240416, 20240301, 0]),
        active_start_time=rng.choice([0, 0, 1, 43000, 43000, 233000, 6000]),
        active_end_time=rng.choice([235959] * 5 + [50000, 0, 240000]),
    )


def _generate_activity(
    rng: Random, job_id: str, session_id: int, start_times: list[datetime]
) -> dict:
    start = rng.choice(start_times) + timedelta(milliseconds=870)
    stop = start + timedelta(seconds=rng.randrange(400), milliseconds=500)
    return dict(
        session_id=session_id,
        job_id=job_id,
        start_execution_date=rng.choice([start] * 10 + [None, datetime(2024, 5, 1)]),
        stop_execution_date=rng.choice([None, None, None, stop]),
        last_executed_step_id=rng.choice([None, None, 1, 1, 2, 4]),
        last_executed_step_date=rng.choice([None, stop, stop]),
    )


def _generate_polls(rng: Random, start_times: dict) -> list[dict]:
    return [
        _generate_activity(rng, job_id, session_id, start_times[job_id][-2:])
        | dict(
            polled_at=polled_at,
            current_session_id=rng.choice([current_session_id] * 5 + [2]),
        )
        for polled_at, current_session_id in _CAPTURES
        for session_id in (2, 5, 8)
        for job_id in rng.sample(_JOBS, 14)
        if session_id <= current_session_id
    ]
