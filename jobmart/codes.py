"""Numeric codes used in the scheduler's tables."""

# job_history.step_id of the row that records the overall outcome of a run.
OUTCOME_STEP_ID = 0

# job_history.run_status
FAILED = 0
SUCCEEDED = 1
RETRIED = 2
CANCELLED = 3
IN_PROGRESS = 4

# job_steps.on_success_action and on_fail_action
END_WELL = 1
END_BADLY = 2
NEXT_STEP = 3
GO_TO_STEP = 4

# job_schedules.freq_type
ONCE, DAILY, WEEKLY, MONTHLY = 1, 4, 8, 16

# job_schedules.freq_subday_type
EVERY_SECONDS = 2
EVERY_MINUTES = 4
EVERY_HOURS = 8
