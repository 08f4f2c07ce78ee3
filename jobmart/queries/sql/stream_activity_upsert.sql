SELECT session_id, upper(job_id) AS job_id, polled_at, start_execution_date, stop_execution_date,
       last_executed_step_id, last_executed_step_date
FROM polls
QUALIFY row_number() OVER (PARTITION BY session_id, upper(job_id) ORDER BY polled_at DESC) = 1
