SELECT instance_id, job_id, start_time, row_number() OVER job AS old_job_instance,
       if(kept, count(*) FILTER (kept) OVER job, NULL) AS new_job_instance
FROM (SELECT *, end_time >= TIMESTAMP '2024-03-01' AS kept FROM successful_outcomes)
SEMI JOIN job_dim USING (job_id)
WINDOW job AS (
    PARTITION BY job_id ORDER BY start_time, duration_seconds, retries_attempted, instance_id)
