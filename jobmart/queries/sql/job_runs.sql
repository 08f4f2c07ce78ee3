SELECT job_id,
       row_number() OVER (
           PARTITION BY job_id ORDER BY start_time, duration_seconds, retries_attempted
       ) AS job_instance,
       start_time, end_time, duration_seconds, run_status, retries_attempted, step_count
FROM successful_outcomes JOIN job_dim USING (job_id)
