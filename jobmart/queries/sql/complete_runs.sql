SELECT job_id, job_instance
FROM completed_step_counts JOIN job_dim USING (job_id)
WHERE step_execution_count = step_count
