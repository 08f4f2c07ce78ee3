SELECT instance_id, job_id, step_id, run_date, run_time, run_duration, reason
FROM checked_log
WHERE reason IS NOT NULL
