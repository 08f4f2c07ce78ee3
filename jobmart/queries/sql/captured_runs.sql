-- The runs open in each capture's own session, excluded jobs too.
SELECT DISTINCT c.*, upper(job_id) AS job_id, start_execution_date, last_executed_step_id
FROM polls JOIN captures c USING (polled_at, session_id)
WHERE start_execution_date IS NOT NULL AND stop_execution_date IS NULL
