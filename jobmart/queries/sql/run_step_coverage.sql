SELECT job_id, name, job_instance, step_count::INT AS job_step_count, executed_steps,
       duration_seconds
FROM run_step_totals JOIN job_dim USING (job_id)
