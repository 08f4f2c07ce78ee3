SELECT job_id, step_id, count(*)::INT AS count,
       (sum(duration_seconds) // count(*))::INT AS avg_duration_seconds
FROM step_runs SEMI JOIN complete_runs USING (job_id, job_instance)
GROUP BY ALL
