SELECT upper(job_id) AS job_id, start_execution_date, last_executed_step_id, last_executed_step_date
FROM job_activity
WHERE session_id = (SELECT max(session_id) FROM sessions)
  AND start_execution_date IS NOT NULL AND stop_execution_date IS NULL
