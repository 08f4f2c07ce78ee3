SELECT job_id, job_instance, count(DISTINCT step_id)::INT AS step_execution_count
FROM step_runs
GROUP BY ALL
