SELECT job_id, count(*)::INT AS execution_count,
       (sum(duration_seconds) // count(*))::INT AS average_duration_seconds,
       (sum(retries_attempted) // count(*))::INT AS average_retries_attempted
FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)
GROUP BY ALL
