SELECT job_id, step_id, start_time, end_time, duration_seconds, run_status, retries_attempted
FROM decode_history
WHERE step_id > 0 AND run_status = 1
QUALIFY instance_id = min(instance_id) OVER (PARTITION BY job_id, step_id, start_time)
