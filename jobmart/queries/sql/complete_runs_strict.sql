SELECT job_id, job_instance FROM run_step_coverage WHERE executed_steps = job_step_count
